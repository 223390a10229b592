-- uses: brk, dp
-- Triage context per break: security, six latest trades, the day's price and FX warning signs.
ctx AS (
    WITH RECURSIVE keys AS (
        SELECT DISTINCT run_date, security_id FROM brk WHERE security_id IS NOT NULL
    ), recent AS (
        SELECT k.run_date, k.security_id, t.trade_id, t.status,
            row_number() OVER (PARTITION BY k.run_date, k.security_id
                               ORDER BY t.feed_date DESC, t.trade_id DESC NULLS LAST, t.id DESC) AS rn
        FROM keys AS k JOIN fact_trade AS t ON t.security_id = k.security_id AND t.feed_date <= k.run_date
    ), rt AS (
        SELECT run_date, security_id, list(trade_id ORDER BY rn) AS ids, bool_or(status = 'PENDING') AS pending
        FROM recent WHERE rn <= 6 GROUP BY run_date, security_id
    ), pf AS (
        SELECT p.feed_date, p.security_id,
            bool_or(coalesce(CAST(p.price_timestamp AS DATE) < p.feed_date, FALSE)) AS stale,
            bool_or(coalesce(pc > 0 AND abs(pc / dp.avg_price - 1) > 0.25, FALSE)) AS outlier,
            bool_or(coalesce(pc <= 0, FALSE)) AS nonpos
        FROM (SELECT *, CASE WHEN isnan(price) THEN NULL ELSE price END AS pc FROM fact_price) AS p
        LEFT JOIN dp ON dp.security_id = p.security_id
            AND dp.feed_date = CAST(p.feed_date - CASE WHEN isodow(p.feed_date) = 1 THEN 3
                                                  WHEN isodow(p.feed_date) = 7 THEN 2 ELSE 1 END AS DATE)
        WHERE p.security_id IS NOT NULL
        GROUP BY p.feed_date, p.security_id
    ), b AS (
        SELECT brk.break_id, brk.run_date, brk.security_id, brk.break_type, brk.severity,
            CASE WHEN s.security_id IS NULL THEN brk.security_id ELSE s.name END AS security_name,
            CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END AS currency
        FROM brk LEFT JOIN dim_security AS s ON s.security_id = brk.security_id
    )
    SELECT b.break_id, b.run_date, b.security_id, b.security_name, b.currency,
        coalesce(rt.ids, []::VARCHAR[]) AS recent_trade_ids,
        coalesce(rt.pending, FALSE) AS has_pending_trade,
        pf.feed_date IS NULL AS price_missing,
        coalesce(pf.stale, FALSE) AS price_stale,
        coalesce(pf.outlier, FALSE) AS price_outlier,
        coalesce(pf.stale OR pf.outlier OR pf.nonpos, FALSE) AS price_bad,
        coalesce(b.currency <> 'CAD', TRUE)
            AND NOT EXISTS (SELECT 1 FROM fact_fx AS f WHERE f.feed_date = b.run_date AND f.from_ccy = b.currency)
            AS fx_missing,
        b.break_type, b.severity
    FROM b
    LEFT JOIN rt ON rt.run_date = b.run_date AND rt.security_id = b.security_id
    LEFT JOIN pf ON pf.feed_date = b.run_date AND pf.security_id = b.security_id
)
