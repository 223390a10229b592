-- Six status rows per listed feed day: accepted when all six feeds' latest listings have bytes.
ingest AS (
    WITH latest AS (
        SELECT feed_date, feed_name, file_bytes,
            row_number() OVER (PARTITION BY feed_date, feed_name ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM feed_delivery
    ), days AS (
        SELECT d.feed_date,
            coalesce((SELECT count(*) FROM latest AS l WHERE l.feed_date = d.feed_date AND l.rn = 1 AND l.file_bytes > 0
                        AND l.feed_name IN ('market_prices', 'fx_rates', 'internal_positions', 'custodian_positions',
                                            'trades', 'cash_ledger')), 0) = 6 AS accepted
        FROM (SELECT DISTINCT feed_date FROM feed_delivery) AS d
    ), counts AS (
        SELECT 'fact_price' AS feed, feed_date, count(*) AS n FROM fact_price GROUP BY feed_date
        UNION ALL SELECT 'fact_fx', feed_date, count(*) FROM fact_fx GROUP BY feed_date
        UNION ALL SELECT 'fact_position_internal', feed_date, count(*) FROM fact_position_internal GROUP BY feed_date
        UNION ALL SELECT 'fact_position_custodian', feed_date, count(*) FROM fact_position_custodian GROUP BY feed_date
        UNION ALL SELECT 'fact_trade', feed_date, count(*) FROM fact_trade GROUP BY feed_date
        UNION ALL SELECT 'fact_cash', feed_date, count(*) FROM fact_cash GROUP BY feed_date
    )
    SELECT days.feed_date, f.feed, days.accepted,
        CAST(CASE WHEN days.accepted THEN coalesce(counts.n, 0) ELSE 0 END AS BIGINT) AS rows_landed
    FROM days
    CROSS JOIN (VALUES ('fact_price'), ('fact_fx'), ('fact_position_internal'), ('fact_position_custodian'),
                       ('fact_trade'), ('fact_cash')) AS f(feed)
    LEFT JOIN counts ON counts.feed = f.feed AND counts.feed_date = days.feed_date
)
