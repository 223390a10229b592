-- uses: cal, rates, scrub
-- NAV per business day and pool: gross from positions and cash, then a recursive fee walk per pool.
nav AS (
    WITH RECURSIVE pos AS (
        SELECT i.feed_date, i.pool_id,
            (CASE WHEN isnan(i.quantity) THEN NULL ELSE i.quantity END)
            * coalesce(sp.scrubbed_price, CASE WHEN isnan(i.cost_basis_local) THEN NULL ELSE i.cost_basis_local END)
            * coalesce(r.rate, 1.0) AS term
        FROM fact_position_internal AS i
        LEFT JOIN scrub AS sp ON sp.price_day = i.feed_date AND sp.security_id = i.security_id
        LEFT JOIN dim_security AS s ON s.security_id = i.security_id
        LEFT JOIN rates AS r ON r.rate_day = i.feed_date
            AND r.currency = CASE WHEN s.security_id IS NULL THEN 'USD' ELSE s.currency END
    ), pv AS (
        SELECT feed_date, pool_id,
            CASE WHEN count(*) FILTER (WHERE term IS NULL) > 0 THEN NULL
                 ELSE CAST(sum(CAST(term AS DECIMAL(38, 10))) AS DOUBLE) END AS pos_value
        FROM pos GROUP BY feed_date, pool_id
    ), cash AS (
        SELECT feed_date, pool_id,
            arg_max_null(CASE WHEN isnan(closing_cash) THEN NULL ELSE closing_cash END, id) AS cash
        FROM fact_cash GROUP BY feed_date, pool_id
    ), g AS (
        SELECT cal.cal_date AS nav_date, cal.day_index, p.pool_id, CAST(p.mgmt_fee_bps AS DOUBLE) AS bps,
            round(CAST(CAST(CASE WHEN cash.pool_id IS NULL THEN 0.0 ELSE cash.cash END AS DECIMAL(38, 10))
                + CAST(CASE WHEN pv.pool_id IS NULL THEN 0.0 ELSE pv.pos_value END AS DECIMAL(38, 10)) AS DOUBLE), 2)
                AS gross
        FROM cal CROSS JOIN dim_pool AS p
        LEFT JOIN pv ON pv.feed_date = cal.cal_date AND pv.pool_id = p.pool_id
        LEFT JOIN cash ON cash.feed_date = cal.cal_date AND cash.pool_id = p.pool_id
    ), walk AS (
        SELECT nav_date, day_index, pool_id, gross,
            round(gross * bps / 10000 / 365, 2) AS liab,
            round(gross - round(gross * bps / 10000 / 365, 2), 2) AS nav
        FROM g WHERE day_index = 0
        UNION ALL
        SELECT g.nav_date, g.day_index, g.pool_id, g.gross,
            round(coalesce(w.nav, g.gross) * g.bps / 10000 / 365, 2),
            round(g.gross - round(coalesce(w.nav, g.gross) * g.bps / 10000 / 365, 2), 2)
        FROM walk AS w JOIN g ON g.pool_id = w.pool_id AND g.day_index = w.day_index + 1
    ), units AS (
        SELECT pool_id, CAST(sum(CAST(CASE WHEN isnan(units_held) THEN NULL ELSE units_held END AS DECIMAL(38, 10))) AS DOUBLE) AS u
        FROM client_allocation GROUP BY pool_id
    )
    SELECT w.nav_date, w.pool_id, w.gross AS gross_asset_value_cad, w.liab AS liabilities_cad, w.nav AS nav_cad,
        coalesce(units.u, 0.0) AS units_outstanding,
        CASE WHEN coalesce(units.u, 0.0) <> 0 THEN round(w.nav / units.u, 6) ELSE 0.0 END AS unit_price
    FROM walk AS w LEFT JOIN units ON units.pool_id = w.pool_id
)
