-- uses: dp
WITH d AS (SELECT max(feed_date) AS d FROM fact_position_internal),
pos AS (
    SELECT i.pool_id, i.security_id, s.currency,
        CASE WHEN isnan(i.quantity) THEN NULL ELSE i.quantity END AS quantity,
        coalesce(dp.avg_price, CASE WHEN isnan(i.cost_basis_local) THEN NULL ELSE i.cost_basis_local END) AS price
    FROM fact_position_internal AS i
    JOIN dim_security AS s ON s.security_id = i.security_id
    LEFT JOIN dp ON dp.feed_date = i.feed_date AND dp.security_id = i.security_id
    WHERE i.feed_date = (SELECT d FROM d)
), q AS (
    SELECT from_ccy, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate FROM fact_fx
    WHERE feed_date = (SELECT d FROM d) AND to_ccy = 'CAD'
)
SELECT pos.pool_id,
    round(CAST(sum(CAST(pos.quantity * pos.price *
        CASE WHEN pos.currency = 'CAD' THEN 1.0 ELSE coalesce(q.rate, 1.35) END AS DECIMAL(38, 10))) AS DOUBLE), 2)
        AS positions_value_cad
FROM pos LEFT JOIN q ON q.from_ccy = pos.currency AND pos.currency <> 'CAD'
GROUP BY pos.pool_id
