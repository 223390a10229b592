WITH book AS (
    SELECT feed_date, pool_id, security_id,
        arg_max_null(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END, id) AS book_qty
    FROM fact_position_internal WHERE pool_id IS NOT NULL AND security_id IS NOT NULL
    GROUP BY feed_date, pool_id, security_id
)
SELECT c.feed_date, c.pool_id, count(*) AS lagging_rows,
    count(*) FILTER (WHERE coalesce(abs((CASE WHEN isnan(c.quantity) THEN NULL ELSE c.quantity END) - b.book_qty) <= 0.01,
                                    FALSE)) AS explained_rows
FROM fact_position_custodian AS c
LEFT JOIN book AS b ON b.pool_id = c.pool_id AND b.security_id = c.security_id
    AND b.feed_date = CAST(c.feed_date - CASE WHEN isodow(c.feed_date) = 1 THEN 3
                                         WHEN isodow(c.feed_date) = 7 THEN 2 ELSE 1 END AS DATE)
WHERE c.position_date < c.feed_date
GROUP BY c.feed_date, c.pool_id
