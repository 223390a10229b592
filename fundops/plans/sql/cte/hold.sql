-- uses: nav
-- Every allocation valued on every business day at that day's unit price.
hold AS (
    SELECT cal.cal_date AS holding_date, a.client_id, a.pool_id,
        CASE WHEN isnan(a.units_held) THEN NULL ELSE a.units_held END AS units_held,
        round((CASE WHEN isnan(a.units_held) THEN NULL ELSE a.units_held END)
              * CASE WHEN nav.pool_id IS NULL THEN 0.0 ELSE nav.unit_price END, 2) AS holding_value_cad
    FROM client_allocation AS a CROSS JOIN cal
    LEFT JOIN nav ON nav.nav_date = cal.cal_date AND nav.pool_id = a.pool_id
)
