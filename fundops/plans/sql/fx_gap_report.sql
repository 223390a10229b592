-- uses: rates, fxq
WITH held AS (
    SELECT i.feed_date AS rate_day, s.currency, count(*) AS held_rows
    FROM fact_position_internal AS i JOIN dim_security AS s ON s.security_id = i.security_id
    WHERE s.currency IS NOT NULL AND s.currency <> 'CAD' AND i.feed_date IN (SELECT cal_date FROM cal)
    GROUP BY i.feed_date, s.currency
)
SELECT h.rate_day, h.currency, h.held_rows, coalesce(r.origin, 'assumed') AS origin, coalesce(r.rate, 1.0) AS rate,
    CAST(date_diff('day', (SELECT max(q.feed_date) FROM fxq AS q WHERE q.from_ccy = h.currency AND q.feed_date <= h.rate_day),
                   h.rate_day) AS INTEGER) AS days_since_feed
FROM held AS h LEFT JOIN rates AS r ON r.rate_day = h.rate_day AND r.currency = h.currency
