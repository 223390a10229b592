-- uses: nav
SELECT n.nav_date AS pnl_date, n.pool_id, n.nav_cad, p.nav_cad AS prior_nav_cad,
    CASE WHEN p.nav_cad IS NULL THEN 0.0 ELSE round(n.nav_cad - p.nav_cad, 2) END AS daily_pnl_cad
FROM nav AS n
JOIN cal ON cal.cal_date = n.nav_date
LEFT JOIN nav AS p ON p.nav_date = cal.prior_date AND p.pool_id = n.pool_id
