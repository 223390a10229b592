-- uses: nav, dq, brk
-- Headline metrics per day with NAV rows.
pm AS (
    SELECT n.nav_date AS metric_date, sc.score AS dq_score, n.total AS total_nav_cad,
        CAST(coalesce(b.total, 0) AS BIGINT) AS breaks_total, CAST(coalesce(b.high, 0) AS BIGINT) AS breaks_high
    FROM (SELECT nav_date, round(CAST(sum(CAST(nav_cad AS DECIMAL(38, 10))) AS DOUBLE), 2) AS total
          FROM nav GROUP BY nav_date) AS n
    LEFT JOIN (SELECT run_date, round(avg(pass_rate) * 100, 1) AS score FROM dq GROUP BY run_date) AS sc
        ON sc.run_date = n.nav_date
    LEFT JOIN (SELECT run_date, count(*) AS total, count(*) FILTER (WHERE severity = 'HIGH') AS high
               FROM brk GROUP BY run_date) AS b ON b.run_date = n.nav_date
)
