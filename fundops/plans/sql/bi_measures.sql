-- uses: nav, dq, brk
SELECT cal.cal_date AS measure_date, p.pool_id, p.asset_class, n.total AS total_nav, q.score AS dq_score,
    q.failed AS failed_records, CAST(coalesce(b.open_n, 0) AS BIGINT) AS open_breaks,
    CAST(coalesce(b.high_n, 0) AS BIGINT) AS high_breaks, b.impact AS mv_impact,
    CAST(coalesce(t.n, 0) AS BIGINT) AS pending_trades
FROM cal CROSS JOIN dim_pool AS p
LEFT JOIN (SELECT nav_date, pool_id, CAST(sum(CAST(nav_cad AS DECIMAL(38, 10))) AS DOUBLE) AS total
           FROM nav GROUP BY nav_date, pool_id) AS n ON n.nav_date = cal.cal_date AND n.pool_id = p.pool_id
LEFT JOIN (SELECT run_date, avg(pass_rate) * 100 AS score, CAST(sum(records_failed) AS BIGINT) AS failed
           FROM dq GROUP BY run_date) AS q ON q.run_date = cal.cal_date
LEFT JOIN (SELECT run_date, pool_id, count(*) FILTER (WHERE status = 'OPEN') AS open_n,
                  count(*) FILTER (WHERE severity = 'HIGH') AS high_n,
                  CAST(sum(CAST(mv_impact_cad AS DECIMAL(38, 10))) AS DOUBLE) AS impact
           FROM brk GROUP BY run_date, pool_id) AS b ON b.run_date = cal.cal_date AND b.pool_id = p.pool_id
LEFT JOIN (SELECT feed_date, pool_id, count(*) AS n FROM fact_trade WHERE status = 'PENDING'
           GROUP BY feed_date, pool_id) AS t ON t.feed_date = cal.cal_date AND t.pool_id = p.pool_id
