SELECT s.security_id, s.ticker,
    CASE WHEN s.ticker IS NULL THEN NULL WHEN s.ticker LIKE '%.TO' THEN 'CAD' ELSE 'USD' END AS derived_currency,
    CASE WHEN s.ticker IS NULL THEN NULL WHEN s.ticker LIKE '%.TO' THEN 'CA' ELSE 'US' END AS derived_country,
    p.asset_class AS pool_asset_class,
    coalesce((CASE WHEN s.ticker IS NULL THEN NULL WHEN s.ticker LIKE '%.TO' THEN 'CAD' ELSE 'USD' END) = s.currency,
             FALSE) AS currency_agrees
FROM dim_security AS s LEFT JOIN dim_pool AS p ON p.pool_id = s.pool_id
