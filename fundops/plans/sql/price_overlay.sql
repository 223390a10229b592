WITH v AS (
    SELECT ticker, close_date, max(close) AS vclose FROM vendor_close
    WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ticker, close_date
)
SELECT p.id, p.security_id, p.price_date,
    CASE WHEN v.vclose IS NOT NULL THEN round(v.vclose, 4)
         WHEN isnan(p.price) THEN NULL ELSE p.price END AS price,
    CASE WHEN v.vclose IS NOT NULL THEN 'VENDOR' ELSE p.source END AS source
FROM fact_price AS p
LEFT JOIN dim_security AS s ON s.security_id = p.security_id
LEFT JOIN v ON v.ticker = s.ticker AND v.close_date = p.price_date
