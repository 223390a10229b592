-- uses: nav
SELECT nav_date, CAST(sum(CAST(nav_cad AS DECIMAL(38, 10))) AS DOUBLE) / 1000000 AS total_nav_millions
FROM nav GROUP BY nav_date
