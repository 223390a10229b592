-- uses: pm
SELECT pm.*, CAST(date_trunc('month', metric_date) AS DATE) AS month,
    round(avg(dq_score) OVER (PARTITION BY date_trunc('month', metric_date)), 1) AS month_mean_score
FROM pm
