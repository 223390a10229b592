-- uses: nav
SELECT n.pool_id, p.pool_name, n.nav_cad / 1000000 AS nav_millions
FROM nav AS n JOIN dim_pool AS p ON p.pool_id = n.pool_id
WHERE n.nav_date = (SELECT max(nav_date) FROM nav)
