-- uses: pm
WITH last5 AS (SELECT cal_date FROM cal ORDER BY cal_date DESC LIMIT 5)
SELECT pm.*, round(avg(dq_score) OVER (), 1) AS week_mean_score
FROM pm WHERE metric_date IN (SELECT cal_date FROM last5)
