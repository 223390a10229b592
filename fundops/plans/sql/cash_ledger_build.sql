-- uses: rates, dp
WITH v AS (
    SELECT i.feed_date, i.pool_id,
        CAST(sum(CAST(coalesce((CASE WHEN isnan(i.quantity) THEN NULL ELSE i.quantity END)
                               * coalesce(dp.avg_price, 0.0) * coalesce(r.rate, 1.0), 0.0) AS DECIMAL(38, 10))) AS DOUBLE)
            AS value
    FROM fact_position_internal AS i
    LEFT JOIN dp ON dp.feed_date = i.feed_date AND dp.security_id = i.security_id
    LEFT JOIN dim_security AS s ON s.security_id = i.security_id
    LEFT JOIN rates AS r ON r.rate_day = i.feed_date
        AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
    GROUP BY i.feed_date, i.pool_id
), st AS (
    SELECT t.feed_date, t.pool_id,
        CAST(sum(CAST(coalesce(CASE WHEN t.side = 'SELL' THEN 1 ELSE -1 END
            * (CASE WHEN isnan(t.quantity) THEN NULL ELSE t.quantity END)
            * (CASE WHEN isnan(t.price) THEN NULL ELSE t.price END) * coalesce(r.rate, 1.0), 0.0)
            AS DECIMAL(38, 10))) AS DOUBLE) AS settled
    FROM fact_trade AS t
    LEFT JOIN dim_security AS s ON s.security_id = t.security_id
    LEFT JOIN rates AS r ON r.rate_day = t.feed_date
        AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
    WHERE t.status = 'SETTLED'
    GROUP BY t.feed_date, t.pool_id
), g AS (
    SELECT cal.cal_date, p.pool_id,
        round(coalesce(v.value, 0.0) * coalesce(p.mgmt_fee_bps, 0) / 10000 / 365, 2) AS fees,
        round(coalesce(st.settled, 0.0), 2) AS trade_settlement,
        round(0.03 * coalesce(v.value, 0.0), 2) AS first_open
    FROM cal CROSS JOIN dim_pool AS p
    LEFT JOIN v ON v.feed_date = cal.cal_date AND v.pool_id = p.pool_id
    LEFT JOIN st ON st.feed_date = cal.cal_date AND st.pool_id = p.pool_id
), c AS (
    SELECT *, CAST(round(trade_settlement * 100) AS BIGINT) - CAST(round(fees * 100) AS BIGINT) AS net,
        first_value(CAST(round(first_open * 100) AS BIGINT)) OVER (PARTITION BY pool_id ORDER BY cal_date) AS open0
    FROM g
), r AS (
    SELECT *, open0 + sum(net) OVER (PARTITION BY pool_id ORDER BY cal_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_cents
    FROM c
)
SELECT cal_date AS cash_date, pool_id, (close_cents - net) / 100.0 AS opening_cash, 0.0 AS subscriptions,
    0.0 AS redemptions, trade_settlement, fees, close_cents / 100.0 AS closing_cash
FROM r
