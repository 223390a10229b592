-- uses: rates
WITH t AS (
    SELECT t.feed_date, t.pool_id,
        CASE WHEN t.side = 'SELL' THEN 1 ELSE -1 END
        * (CASE WHEN isnan(t.quantity) THEN NULL ELSE t.quantity END)
        * (CASE WHEN isnan(t.price) THEN NULL ELSE t.price END) * coalesce(r.rate, 1.0) AS term
    FROM fact_trade AS t
    LEFT JOIN dim_security AS s ON s.security_id = t.security_id
    LEFT JOIN rates AS r ON r.rate_day = t.feed_date
        AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
    WHERE t.status = 'SETTLED'
), st AS (
    SELECT feed_date, pool_id,
        CASE WHEN count(*) FILTER (WHERE term IS NULL) > 0 THEN NULL
             ELSE CAST(sum(CAST(term AS DECIMAL(38, 10))) AS DOUBLE) END AS settled
    FROM t GROUP BY feed_date, pool_id
), c AS (
    SELECT id, feed_date, pool_id,
        CASE WHEN isnan(opening_cash) THEN NULL ELSE opening_cash END AS opening_cash,
        CASE WHEN isnan(subscriptions) THEN NULL ELSE subscriptions END AS subscriptions,
        CASE WHEN isnan(redemptions) THEN NULL ELSE redemptions END AS redemptions,
        CASE WHEN isnan(trade_settlement) THEN NULL ELSE trade_settlement END AS trade_settlement,
        CASE WHEN isnan(fees) THEN NULL ELSE fees END AS fees,
        CASE WHEN isnan(closing_cash) THEN NULL ELSE closing_cash END AS closing_cash
    FROM fact_cash
), pc AS (
    SELECT feed_date, pool_id, arg_max_null(closing_cash, id) AS prior_closing FROM c GROUP BY feed_date, pool_id
), x AS (
    SELECT c.*,
        c.opening_cash + c.subscriptions - c.redemptions + c.trade_settlement - c.fees - c.closing_cash AS identity_diff,
        c.trade_settlement - CASE WHEN st.pool_id IS NULL AND st.feed_date IS NULL THEN 0.0 ELSE st.settled END
            AS settlement_diff,
        CASE WHEN pc.feed_date IS NULL THEN 0.0 ELSE c.opening_cash - pc.prior_closing END AS continuity_diff
    FROM c
    LEFT JOIN st ON st.feed_date = c.feed_date AND st.pool_id = c.pool_id
    LEFT JOIN pc ON pc.pool_id = c.pool_id
        AND pc.feed_date = CAST(c.feed_date - CASE WHEN isodow(c.feed_date) = 1 THEN 3
                                              WHEN isodow(c.feed_date) = 7 THEN 2 ELSE 1 END AS DATE)
)
SELECT feed_date AS run_date, pool_id, closing_cash,
    round(identity_diff, 4) AS identity_diff, round(settlement_diff, 4) AS settlement_diff,
    round(continuity_diff, 4) AS continuity_diff,
    CASE WHEN coalesce(abs(identity_diff) < 0.05 AND abs(settlement_diff) < 1.0 AND abs(continuity_diff) < 0.05, FALSE)
         THEN 'OK' ELSE 'BREAK' END AS status
FROM x
