-- uses: cal, dp
-- Scrubbed daily price per security: a recursive walk over the business days.
scrub AS (
    WITH RECURSIVE first_day AS (
        SELECT dp.security_id, min(cal.day_index) AS first_index
        FROM dp JOIN cal ON cal.cal_date = dp.feed_date GROUP BY dp.security_id
    ), base AS (
        SELECT f.security_id, cal.cal_date, cal.day_index, dp.avg_price AS p
        FROM first_day AS f JOIN cal ON cal.day_index >= f.first_index
        LEFT JOIN dp ON dp.feed_date = cal.cal_date AND dp.security_id = f.security_id
    ), walk AS (
        SELECT b.security_id, b.cal_date, b.day_index, b.p AS last, b.p AS scrubbed_price, TRUE AS accepted
        FROM base AS b JOIN first_day AS f ON f.security_id = b.security_id AND b.day_index = f.first_index
        UNION ALL
        SELECT b.security_id, b.cal_date, b.day_index,
            CASE WHEN b.p IS NOT NULL AND abs(b.p / w.last - 1) <= 0.25 THEN b.p ELSE w.last END,
            CASE WHEN b.p IS NOT NULL AND abs(b.p / w.last - 1) <= 0.25 THEN b.p ELSE w.last END,
            coalesce(b.p IS NOT NULL AND abs(b.p / w.last - 1) <= 0.25, FALSE)
        FROM walk AS w JOIN base AS b ON b.security_id = w.security_id AND b.day_index = w.day_index + 1
    )
    SELECT cal_date AS price_day, security_id, scrubbed_price, accepted FROM walk
)
