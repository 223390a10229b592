-- uses: hold
SELECT h.holding_date, h.client_id, c.client_name, h.pool_id, p.pool_name, h.units_held, h.holding_value_cad
FROM hold AS h JOIN dim_client AS c ON c.client_id = h.client_id JOIN dim_pool AS p ON p.pool_id = h.pool_id
