-- uses: hold
SELECT c.client_name, CAST(sum(CAST(h.holding_value_cad AS DECIMAL(38, 10))) AS DOUBLE) AS total_value_cad
FROM hold AS h JOIN dim_client AS c ON c.client_id = h.client_id
WHERE h.holding_date = (SELECT max(holding_date) FROM hold)
GROUP BY c.client_name
