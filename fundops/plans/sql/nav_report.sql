-- uses: nav
SELECT n.nav_date, n.pool_id, p.pool_name, n.nav_cad, n.units_outstanding, n.unit_price,
    CASE WHEN pr.nav_cad IS NULL THEN 0.0 ELSE round(n.nav_cad - pr.nav_cad, 2) END AS daily_pnl_cad
FROM nav AS n
JOIN dim_pool AS p ON p.pool_id = n.pool_id
JOIN cal ON cal.cal_date = n.nav_date
LEFT JOIN nav AS pr ON pr.nav_date = cal.prior_date AND pr.pool_id = n.pool_id
