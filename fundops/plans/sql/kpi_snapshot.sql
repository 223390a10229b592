-- uses: nav, dq, brk
WITH d AS (SELECT max(nav_date) AS d FROM nav),
k AS (
    SELECT (SELECT d FROM d) AS as_of,
        (SELECT coalesce(CAST(sum(CAST(nav_cad AS DECIMAL(38, 10))) AS DOUBLE), 0.0) FROM nav WHERE nav_date = (SELECT d FROM d))
            AS total_nav,
        (SELECT count(*) FROM nav WHERE nav_date = (SELECT d FROM d)) AS n_pools,
        (SELECT round(avg(pass_rate) * 100, 1) FROM dq WHERE run_date = (SELECT d FROM d)) AS dq_score,
        (SELECT count(*) FROM brk WHERE run_date = (SELECT d FROM d) AND status = 'OPEN') AS open_breaks,
        (SELECT count(*) FROM brk WHERE run_date = (SELECT d FROM d) AND status = 'OPEN' AND severity = 'HIGH')
            AS high_breaks
)
SELECT as_of, total_nav, n_pools, dq_score, open_breaks, high_breaks,
    CASE WHEN dq_score >= 95 THEN 'Healthy' WHEN dq_score >= 90 THEN 'Watch' ELSE 'Poor' END AS dq_label,
    CASE WHEN open_breaks = 0 THEN 'Clear' ELSE 'Review' END AS open_label,
    CASE WHEN high_breaks = 0 THEN 'None' ELSE 'Act today' END AS high_label
FROM k
