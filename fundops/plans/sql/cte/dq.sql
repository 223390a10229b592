-- uses: cal
-- Seven quality-check rows per business day.
dq AS (
    WITH req AS (
        SELECT feed_date, 0 AS ord, 'fact_price' AS feed, count(*) AS n,
            count(*) FILTER (WHERE security_id IS NULL OR price IS NULL OR isnan(price)) AS bad
        FROM fact_price GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 1, 'fact_trade', count(*),
            count(*) FILTER (WHERE trade_id IS NULL OR security_id IS NULL OR quantity IS NULL OR isnan(quantity)
                             OR price IS NULL OR isnan(price) OR status IS NULL)
        FROM fact_trade GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 2, 'fact_position_internal', count(*),
            count(*) FILTER (WHERE pool_id IS NULL OR security_id IS NULL OR quantity IS NULL OR isnan(quantity))
        FROM fact_position_internal GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 3, 'fact_position_custodian', count(*),
            count(*) FILTER (WHERE pool_id IS NULL OR security_id IS NULL OR quantity IS NULL OR isnan(quantity))
        FROM fact_position_custodian GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 4, 'fact_fx', count(*),
            count(*) FILTER (WHERE from_ccy IS NULL OR to_ccy IS NULL OR rate IS NULL OR isnan(rate))
        FROM fact_fx GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 5, 'fact_cash', count(*),
            count(*) FILTER (WHERE pool_id IS NULL OR closing_cash IS NULL OR isnan(closing_cash))
        FROM fact_cash GROUP BY feed_date
    ), held AS (
        SELECT DISTINCT feed_date, security_id FROM fact_position_internal WHERE security_id IS NOT NULL
    ), miss AS (
        SELECT h.feed_date, h.security_id FROM held AS h
        WHERE NOT EXISTS (SELECT 1 FROM fact_price AS p WHERE p.feed_date = h.feed_date AND p.security_id = h.security_id)
    ), pc AS (
        SELECT feed_date, security_id, id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, price_timestamp,
            price_date
        FROM fact_price
    ), prior AS (
        SELECT feed_date, security_id, arg_max_null(price, id) AS pp FROM pc WHERE security_id IS NOT NULL
        GROUP BY feed_date, security_id
    ), outl AS (
        SELECT pc.feed_date, pc.price IS NULL OR pc.price <= 0 AS nonpos,
            coalesce(NOT (pc.price IS NULL OR pc.price <= 0) AND prior.pp > 0 AND abs(pc.price / prior.pp - 1) > 0.25,
                     FALSE) AS moved
        FROM pc LEFT JOIN prior
          ON prior.security_id = pc.security_id
         AND prior.feed_date = CAST(pc.feed_date - CASE WHEN isodow(pc.feed_date) = 1 THEN 3
                                                    WHEN isodow(pc.feed_date) = 7 THEN 2 ELSE 1 END AS DATE)
    ), dupk AS (
        SELECT feed_date, count(*) AS n FROM fact_price GROUP BY feed_date, security_id, price_date
    ), pos AS (
        SELECT feed_date, pool_id, security_id FROM fact_position_internal
        UNION ALL SELECT feed_date, pool_id, security_id FROM fact_position_custodian
    ), need AS (
        SELECT DISTINCT p.feed_date, s.currency
        FROM fact_position_internal AS p JOIN dim_security AS s ON s.security_id = p.security_id
        WHERE s.currency <> 'CAD'
    ), needx AS (
        SELECT n.*, EXISTS (SELECT 1 FROM fact_fx AS f WHERE f.feed_date = n.feed_date AND f.from_ccy = n.currency) AS have
        FROM need AS n
    ), res AS (
        SELECT feed_date AS run_date, 'schema_validation' AS check_name, sum(n) AS checked, sum(bad) AS failed,
            string_agg(CASE WHEN bad > 0 THEN feed || ': ' || bad || ' rows with a missing required field' END, '; '
                       ORDER BY ord) AS detail
        FROM req GROUP BY feed_date
        UNION ALL
        SELECT h.feed_date, 'price_completeness', count(*), count(m.security_id),
            CASE WHEN count(m.security_id) > 0 THEN count(m.security_id) || ' held securities without a price: '
                || array_to_string(list_slice(list_sort(list(m.security_id) FILTER (WHERE m.security_id IS NOT NULL)), 1, 5), ', ')
                || CASE WHEN count(m.security_id) > 5 THEN '...' ELSE '' END END
        FROM held AS h LEFT JOIN miss AS m ON m.feed_date = h.feed_date AND m.security_id = h.security_id
        GROUP BY h.feed_date
        UNION ALL
        SELECT feed_date, 'price_staleness', count(*), count(*) FILTER (WHERE CAST(price_timestamp AS DATE) < feed_date),
            CASE WHEN count(*) FILTER (WHERE CAST(price_timestamp AS DATE) < feed_date) > 0
                 THEN (count(*) FILTER (WHERE CAST(price_timestamp AS DATE) < feed_date)) || ' prices with a timestamp before the day' END
        FROM fact_price GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 'price_outlier', count(*), count(*) FILTER (WHERE nonpos) + count(*) FILTER (WHERE moved),
            CASE WHEN count(*) FILTER (WHERE nonpos) + count(*) FILTER (WHERE moved) > 0
                 THEN (count(*) FILTER (WHERE nonpos)) || ' non-positive or missing, ' || (count(*) FILTER (WHERE moved))
                      || ' moved more than 25% from the prior day' END
        FROM outl GROUP BY feed_date
        UNION ALL
        SELECT feed_date, 'price_duplicate', sum(n), sum(n) - count(*),
            CASE WHEN sum(n) - count(*) > 0 THEN (sum(n) - count(*)) || ' repeated price rows' END
        FROM dupk GROUP BY feed_date
        UNION ALL
        SELECT pos.feed_date, 'referential_integrity', count(*),
            count(*) FILTER (WHERE (pos.security_id IS NOT NULL AND s.security_id IS NULL)
                                OR (pos.pool_id IS NOT NULL AND pl.pool_id IS NULL)),
            CASE WHEN count(*) FILTER (WHERE (pos.security_id IS NOT NULL AND s.security_id IS NULL)
                                          OR (pos.pool_id IS NOT NULL AND pl.pool_id IS NULL)) > 0
                 THEN (count(*) FILTER (WHERE (pos.security_id IS NOT NULL AND s.security_id IS NULL)
                                           OR (pos.pool_id IS NOT NULL AND pl.pool_id IS NULL)))
                      || ' position rows name an unknown security or pool' END
        FROM pos LEFT JOIN dim_security AS s ON s.security_id = pos.security_id
                 LEFT JOIN dim_pool AS pl ON pl.pool_id = pos.pool_id
        GROUP BY pos.feed_date
        UNION ALL
        SELECT feed_date, 'fx_completeness', count(*), count(*) FILTER (WHERE NOT have),
            CASE WHEN count(*) FILTER (WHERE NOT have) > 0
                 THEN 'no rate for ' || array_to_string(list_sort(list(currency) FILTER (WHERE NOT have)), ', ') END
        FROM needx GROUP BY feed_date
    ), checks AS (
        SELECT * FROM (VALUES
            (1, 'schema_validation', 'HIGH', 'all required fields present'),
            (2, 'price_completeness', 'HIGH', 'every held security has a price'),
            (3, 'price_staleness', 'MEDIUM', 'no stale prices'),
            (4, 'price_outlier', 'HIGH', 'no non-positive prices or outsized moves'),
            (5, 'price_duplicate', 'MEDIUM', 'no repeated price rows'),
            (6, 'referential_integrity', 'HIGH', 'all positions name known securities and pools'),
            (7, 'fx_completeness', 'MEDIUM', 'every held currency has a rate')
        ) AS t(check_order, check_name, severity, clean)
    )
    SELECT cal.cal_date AS run_date, CAST(checks.check_order AS INTEGER) AS check_order, checks.check_name,
        checks.severity,
        CAST(coalesce(res.checked, 0) AS BIGINT) AS records_checked,
        CAST(coalesce(res.failed, 0) AS BIGINT) AS records_failed,
        CASE WHEN coalesce(res.checked, 0) > 0
             THEN round(1.0 - CAST(res.failed AS DOUBLE) / CAST(res.checked AS DOUBLE), 4) ELSE 1.0 END AS pass_rate,
        coalesce(res.detail, checks.clean) AS detail
    FROM cal CROSS JOIN checks
    LEFT JOIN res ON res.run_date = cal.cal_date AND res.check_name = checks.check_name
)
