SELECT feed_date, security_id, price_date, count(*) AS row_count
FROM fact_price
WHERE feed_date = (SELECT max(feed_date) FROM fact_price)
GROUP BY feed_date, security_id, price_date
HAVING count(*) > 1
