-- uses: hold
SELECT pool_id, client_id, holding_value_cad,
    CAST(row_number() OVER (PARTITION BY pool_id ORDER BY holding_value_cad DESC NULLS LAST, client_id) AS INTEGER)
        AS rank_in_pool
FROM hold WHERE holding_date = (SELECT max(holding_date) FROM hold)
