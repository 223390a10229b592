-- uses: cal, rates
WITH t AS (
    SELECT *, CASE WHEN trade_id IS NULL THEN 'row ' || row_number() OVER () ELSE 'id ' || trade_id END AS trade
    FROM fact_trade
), seen AS (
    SELECT cal.cal_date, t.*,
        row_number() OVER (PARTITION BY cal.cal_date, t.trade ORDER BY t.feed_date DESC, t.id DESC NULLS LAST) AS rn
    FROM cal JOIN t ON t.feed_date <= cal.cal_date
), o AS (
    SELECT seen.cal_date, seen.pool_id, greatest(coalesce(seen.settlement_date, seen.cal_date), seen.cal_date) AS due,
        CASE WHEN isnan(seen.quantity) OR isnan(seen.price) THEN NULL ELSE seen.quantity * seen.price END
            * coalesce(r.rate, 1.0) * CASE WHEN seen.side = 'SELL' THEN 1 ELSE -1 END AS amount
    FROM seen LEFT JOIN dim_security AS s ON s.security_id = seen.security_id
    LEFT JOIN rates AS r ON r.rate_day = seen.cal_date
        AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
    WHERE seen.rn = 1 AND seen.status = 'PENDING'
), total AS (
    SELECT cal_date, pool_id, count(*) AS n, sum(amount) FILTER (WHERE amount > 0) AS receipts,
        -sum(amount) FILTER (WHERE amount < 0) AS payments
    FROM o GROUP BY cal_date, pool_id
), net AS (
    SELECT cal_date, pool_id, due, sum(coalesce(amount, 0)) AS amount FROM o GROUP BY cal_date, pool_id, due
), run AS (
    SELECT cal_date, pool_id, sum(amount) OVER (PARTITION BY cal_date, pool_id ORDER BY due) AS balance FROM net
), low AS (
    SELECT cal_date, pool_id, min(balance) AS lowest FROM run GROUP BY cal_date, pool_id
), cash AS (
    SELECT feed_date, pool_id, arg_max_null(CASE WHEN isnan(closing_cash) THEN NULL ELSE closing_cash END, id) AS cash
    FROM fact_cash GROUP BY feed_date, pool_id
), now AS (
    SELECT cal.cal_date, p.pool_id, CASE WHEN cash.pool_id IS NULL THEN 0.0 ELSE cash.cash END AS cash_now
    FROM cal CROSS JOIN (SELECT DISTINCT pool_id FROM dim_pool) AS p
    LEFT JOIN cash ON cash.feed_date = cal.cal_date AND cash.pool_id = p.pool_id
)
SELECT now.cal_date AS forecast_date, now.pool_id, now.cash_now, coalesce(total.n, 0) AS open_trades,
    coalesce(total.receipts, 0.0) AS receipts, coalesce(total.payments, 0.0) AS payments,
    now.cash_now + least(0.0, coalesce(low.lowest, 0.0)) AS lowest_cash
FROM now LEFT JOIN total ON total.cal_date = now.cal_date AND total.pool_id = now.pool_id
LEFT JOIN low ON low.cal_date = now.cal_date AND low.pool_id = now.pool_id
