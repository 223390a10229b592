-- uses: dq
SELECT run_date, avg(pass_rate) * 100 AS score_pct FROM dq GROUP BY run_date
