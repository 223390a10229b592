-- uses: nav
SELECT n.nav_date, n.pool_id, p.pool_name, n.unit_price
FROM nav AS n JOIN dim_pool AS p ON p.pool_id = n.pool_id
