SELECT DISTINCT i.security_id, i.pool_id
FROM fact_position_internal AS i
WHERE i.feed_date = (SELECT max(feed_date) FROM fact_position_internal)
  AND NOT EXISTS (SELECT 1 FROM fact_price AS p WHERE p.feed_date = i.feed_date AND p.security_id = i.security_id)
