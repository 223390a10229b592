-- uses: dq
SELECT run_date, round(avg(pass_rate) * 100, 1) AS overall_score,
    CAST(sum(records_failed) AS BIGINT) AS failed_records,
    CAST(count(*) FILTER (WHERE records_failed > 0) AS INTEGER) AS checks_failing,
    CASE WHEN round(avg(pass_rate) * 100, 1) >= 95 THEN 'Healthy'
         WHEN round(avg(pass_rate) * 100, 1) >= 90 THEN 'Watch' ELSE 'Poor' END AS band
FROM dq GROUP BY run_date
