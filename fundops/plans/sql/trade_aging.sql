SELECT trade_id, trade_date, pool_id, security_id, side, CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
    settlement_date, status,
    CAST(date_diff('day', settlement_date, (SELECT max(feed_date) FROM fact_trade)) AS INTEGER) AS days_overdue
FROM fact_trade
WHERE feed_date = (SELECT max(feed_date) FROM fact_trade) AND status = 'PENDING'
  AND settlement_date < (SELECT max(feed_date) FROM fact_trade)
