SELECT id, feed_date AS report_date, trade_id, trade_date, pool_id, security_id, side,
    CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price, settlement_date, status
FROM fact_trade
