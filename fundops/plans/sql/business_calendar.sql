-- Business days of the feed window with ordinal, prior day, T+2 settlement day and month-end flag.
WITH w AS (
    SELECT min(feed_date) AS lo, max(feed_date) AS hi FROM (
        SELECT feed_date FROM fact_price UNION ALL SELECT feed_date FROM fact_fx
        UNION ALL SELECT feed_date FROM fact_position_internal UNION ALL SELECT feed_date FROM fact_position_custodian
        UNION ALL SELECT feed_date FROM fact_trade UNION ALL SELECT feed_date FROM fact_cash)
), d AS (
    SELECT CAST(g AS DATE) AS cal_date
    FROM w, generate_series(CAST(w.lo AS TIMESTAMP), CAST(w.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
    WHERE isodow(g) <= 5
)
SELECT
    cal_date,
    CAST(row_number() OVER (ORDER BY cal_date) - 1 AS INTEGER) AS day_index,
    lag(cal_date) OVER (ORDER BY cal_date) AS prior_date,
    CAST(cal_date + CASE WHEN isodow(cal_date) IN (4, 5) THEN 4 ELSE 2 END AS DATE) AS settle_date,
    coalesce(month(lead(cal_date) OVER (ORDER BY cal_date)) <> month(cal_date), TRUE) AS is_month_end
FROM d
