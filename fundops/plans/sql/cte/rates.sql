-- uses: cal, fxq
-- Rate into CAD per business day and currency with its origin.
rates AS (
    SELECT rate_day, currency,
        CASE WHEN own IS NOT NULL THEN own WHEN currency = 'CAD' THEN 1.0
             WHEN currency = 'USD' THEN coalesce(carried, 1.35) END AS rate,
        CASE WHEN own IS NOT NULL THEN 'feed' WHEN currency = 'CAD' THEN 'default'
             WHEN currency = 'USD' AND carried IS NOT NULL THEN 'carried' WHEN currency = 'USD' THEN 'default' END AS origin
    FROM (
        SELECT cal.cal_date AS rate_day, ccy.currency, fxq.rate AS own,
            (SELECT arg_max(q2.rate, q2.feed_date) FROM fxq AS q2
             WHERE q2.from_ccy = ccy.currency AND q2.feed_date < cal.cal_date) AS carried
        FROM cal
        CROSS JOIN (SELECT DISTINCT from_ccy AS currency FROM fact_fx WHERE from_ccy IS NOT NULL
                    UNION SELECT 'CAD') AS ccy
        LEFT JOIN fxq ON fxq.feed_date = cal.cal_date AND fxq.from_ccy = ccy.currency
    )
    WHERE own IS NOT NULL OR currency IN ('CAD', 'USD')
)
