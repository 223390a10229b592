-- uses: rates, dp
-- Position breaks of every day, sized, graded and numbered.
brk AS (
    WITH cost AS (
        SELECT feed_date, security_id,
            avg(CASE WHEN isnan(cost_basis_local) THEN NULL ELSE cost_basis_local END) AS avg_cost
        FROM fact_position_internal GROUP BY feed_date, security_id
    ), m AS (
        SELECT
            coalesce(i.feed_date, c.feed_date) AS run_date,
            CASE WHEN i.feed_date IS NOT NULL THEN i.pool_id ELSE c.pool_id END AS pool_id,
            CASE WHEN i.feed_date IS NOT NULL THEN i.security_id ELSE c.security_id END AS security_id,
            i.feed_date IS NOT NULL AS i_here, c.feed_date IS NOT NULL AS c_here,
            coalesce(CASE WHEN isnan(i.quantity) THEN NULL ELSE i.quantity END, 0.0) AS iq,
            coalesce(CASE WHEN isnan(c.quantity) THEN NULL ELSE c.quantity END, 0.0) AS cq
        FROM fact_position_internal AS i
        FULL OUTER JOIN fact_position_custodian AS c
          ON i.feed_date = c.feed_date
         AND i.pool_id IS NOT DISTINCT FROM c.pool_id
         AND i.security_id IS NOT DISTINCT FROM c.security_id
    ), b AS (
        SELECT *, CASE WHEN NOT c_here THEN 'MISSING_IN_CUSTODIAN' WHEN NOT i_here THEN 'MISSING_IN_INTERNAL'
                       WHEN abs(iq - cq) > 0.01 THEN 'QUANTITY_MISMATCH' END AS break_type
        FROM m
    ), s AS (
        SELECT b.run_date, b.pool_id, b.security_id, b.break_type, b.iq, b.cq,
            abs(b.iq - b.cq) * coalesce(dp.avg_price, cost.avg_cost, 0.0) * coalesce(r.rate, 1.0) AS impact
        FROM b
        LEFT JOIN dp ON dp.feed_date = b.run_date AND dp.security_id = b.security_id
        LEFT JOIN cost ON cost.feed_date = b.run_date AND cost.security_id = b.security_id
        LEFT JOIN dim_security AS sec ON sec.security_id = b.security_id
        LEFT JOIN rates AS r ON r.rate_day = b.run_date
            AND r.currency = CASE WHEN sec.security_id IS NULL THEN 'USD' ELSE sec.currency END
        WHERE b.break_type IS NOT NULL
    )
    SELECT
        'BRK' || strftime(run_date, '%Y%m%d') || printf('%04d', row_number() OVER (
            PARTITION BY run_date ORDER BY pool_id NULLS LAST, security_id NULLS LAST, break_type NULLS LAST,
            round(iq, 4) NULLS LAST, round(cq, 4) NULLS LAST)) AS break_id,
        run_date, pool_id, security_id, break_type,
        round(iq, 4) AS internal_qty, round(cq, 4) AS custodian_qty, round(iq - cq, 4) AS qty_diff,
        round(impact, 2) AS mv_impact_cad,
        CASE WHEN impact >= 1000000 THEN 'HIGH' WHEN impact >= 100000 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
        'OPEN' AS status
    FROM s
)
