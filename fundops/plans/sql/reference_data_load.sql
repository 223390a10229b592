WITH w AS (
    SELECT min(feed_date) AS lo, max(feed_date) AS hi FROM (
        SELECT feed_date FROM fact_price UNION ALL SELECT feed_date FROM fact_fx
        UNION ALL SELECT feed_date FROM fact_position_internal UNION ALL SELECT feed_date FROM fact_position_custodian
        UNION ALL SELECT feed_date FROM fact_trade UNION ALL SELECT feed_date FROM fact_cash)
), m AS (
    SELECT 'dim_pool' AS table_name, (SELECT count(*) FROM dim_pool) AS rows,
        (SELECT count(*) FROM dim_pool) - (SELECT count(*) FROM (SELECT DISTINCT pool_id FROM dim_pool)) AS duplicate_keys
    UNION ALL
    SELECT 'dim_security', (SELECT count(*) FROM dim_security),
        (SELECT count(*) FROM dim_security) - (SELECT count(*) FROM (SELECT DISTINCT security_id FROM dim_security))
    UNION ALL
    SELECT 'dim_client', (SELECT count(*) FROM dim_client),
        (SELECT count(*) FROM dim_client) - (SELECT count(*) FROM (SELECT DISTINCT client_id FROM dim_client))
    UNION ALL
    SELECT 'client_allocation', (SELECT count(*) FROM client_allocation),
        (SELECT count(*) FROM client_allocation)
        - (SELECT count(*) FROM (SELECT DISTINCT client_id, pool_id FROM client_allocation))
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
    duplicate_keys = 0 AS written
FROM m
UNION ALL
SELECT 'dim_date', CAST(date_diff('day', lo, hi) + 1 AS BIGINT), CAST(0 AS BIGINT), TRUE FROM w
