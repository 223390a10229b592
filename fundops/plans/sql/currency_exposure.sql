-- uses: rates, scrub
WITH pos AS (
    SELECT i.feed_date, i.pool_id, CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END AS currency,
        (CASE WHEN isnan(i.quantity) THEN NULL ELSE i.quantity END)
        * coalesce(sp.scrubbed_price, CASE WHEN isnan(i.cost_basis_local) THEN NULL ELSE i.cost_basis_local END)
        * coalesce(r.rate, 1.0) AS term
    FROM fact_position_internal AS i
    LEFT JOIN scrub AS sp ON sp.price_day = i.feed_date AND sp.security_id = i.security_id
    LEFT JOIN dim_security AS s ON s.security_id = i.security_id
    LEFT JOIN rates AS r ON r.rate_day = i.feed_date
        AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
)
SELECT feed_date, pool_id, currency,
    round(coalesce(CAST(sum(CAST(term AS DECIMAL(38, 10))) AS DOUBLE), 0.0), 2) AS value_cad,
    count(*) AS holdings, count(*) FILTER (WHERE term IS NULL) AS unvalued_holdings
FROM pos GROUP BY feed_date, pool_id, currency
