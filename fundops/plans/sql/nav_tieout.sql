-- uses: hold
WITH t AS (SELECT holding_date, pool_id, CAST(sum(CAST(holding_value_cad AS DECIMAL(38, 10))) AS DOUBLE) AS total FROM hold GROUP BY holding_date, pool_id)
SELECT n.nav_date, n.pool_id, n.nav_cad, coalesce(t.total, 0.0) AS holdings_total,
    coalesce(abs(coalesce(t.total, 0.0) - n.nav_cad) <= 0.0001 * abs(n.nav_cad), FALSE) AS holdings_ok,
    coalesce(abs(n.gross_asset_value_cad - n.liabilities_cad - n.nav_cad) <= 0.01, FALSE) AS identity_ok
FROM nav AS n LEFT JOIN t ON t.holding_date = n.nav_date AND t.pool_id = n.pool_id
