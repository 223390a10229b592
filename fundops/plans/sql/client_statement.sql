-- uses: nav
WITH m AS (
    SELECT CAST(date_trunc('month', cal_date) AS DATE) AS month, min(cal_date) AS first_day, max(cal_date) AS closing
    FROM cal GROUP BY 1
), span AS (
    SELECT month, closing, coalesce(lag(closing) OVER (ORDER BY month), first_day) AS opening FROM m
)
SELECT span.month, a.client_id, (SELECT min(c.client_name) FROM dim_client AS c WHERE c.client_id = a.client_id) AS client_name,
    a.pool_id,
    round(a.units * CASE WHEN o.pool_id IS NULL THEN 0.0 ELSE o.unit_price END, 2) AS opening_value_cad,
    round(a.units * CASE WHEN c.pool_id IS NULL THEN 0.0 ELSE c.unit_price END, 2) AS closing_value_cad,
    CASE WHEN a.units IS NULL THEN NULL WHEN coalesce(c.units_outstanding, 0) = 0 THEN 0.0
         ELSE a.units / c.units_outstanding * coalesce((SELECT sum(n.liabilities_cad) FROM nav AS n
              WHERE n.pool_id = a.pool_id AND n.nav_date > span.opening AND n.nav_date <= span.closing), 0) END AS fees_cad,
    (c.unit_price / nullif(o.unit_price, 0) - 1) * 100 AS return_pct
FROM (SELECT client_id, pool_id, CASE WHEN isnan(units_held) THEN NULL ELSE units_held END AS units FROM client_allocation) AS a
CROSS JOIN span
LEFT JOIN nav AS o ON o.nav_date = span.opening AND o.pool_id = a.pool_id
LEFT JOIN nav AS c ON c.nav_date = span.closing AND c.pool_id = a.pool_id
