-- Mean positive price per feed day and security.
dp AS (
    SELECT feed_date, security_id, avg(price) AS avg_price, count(*) AS price_rows
    FROM fact_price
    WHERE security_id IS NOT NULL AND NOT isnan(price) AND price > 0
    GROUP BY feed_date, security_id
)
