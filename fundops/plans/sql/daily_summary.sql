-- uses: nav, dq, brk
SELECT cal.cal_date AS run_date, sc.score AS dq_score, coalesce(n.total, 0.0) AS total_nav,
    CAST(coalesce(b.high, 0) AS BIGINT) AS breaks_high, CAST(coalesce(b.medium, 0) AS BIGINT) AS breaks_medium,
    CAST(coalesce(b.low, 0) AS BIGINT) AS breaks_low, CAST(coalesce(t.total, 0) AS BIGINT) AS trades_total,
    CAST(coalesce(t.failed, 0) AS BIGINT) AS trades_failed, CAST(coalesce(t.pending, 0) AS BIGINT) AS trades_pending
FROM cal
LEFT JOIN (SELECT run_date, round(avg(pass_rate) * 100, 1) AS score FROM dq GROUP BY run_date) AS sc
    ON sc.run_date = cal.cal_date
LEFT JOIN (SELECT nav_date, CAST(sum(CAST(nav_cad AS DECIMAL(38, 10))) AS DOUBLE) AS total FROM nav GROUP BY nav_date)
    AS n ON n.nav_date = cal.cal_date
LEFT JOIN (SELECT run_date, count(*) FILTER (WHERE severity = 'HIGH') AS high,
                  count(*) FILTER (WHERE severity = 'MEDIUM') AS medium, count(*) FILTER (WHERE severity = 'LOW') AS low
           FROM brk GROUP BY run_date) AS b ON b.run_date = cal.cal_date
LEFT JOIN (SELECT feed_date, count(*) AS total, count(*) FILTER (WHERE status = 'FAILED') AS failed,
                  count(*) FILTER (WHERE status = 'PENDING') AS pending
           FROM fact_trade GROUP BY feed_date) AS t ON t.feed_date = cal.cal_date
