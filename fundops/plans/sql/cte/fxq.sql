-- The day's quote into CAD per currency: highest-id non-NULL rate.
fxq AS (
    SELECT feed_date, from_ccy, arg_max(rate, id) AS rate
    FROM fact_fx
    WHERE to_ccy = 'CAD' AND rate IS NOT NULL AND NOT isnan(rate) AND from_ccy IS NOT NULL
    GROUP BY feed_date, from_ccy
)
