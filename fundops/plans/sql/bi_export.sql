-- uses: hold, dq, brk
SELECT 'fact_nav' AS export_name, CAST((SELECT count(*) FROM nav) AS BIGINT) AS rows_exported
UNION ALL SELECT 'fact_client_holding', (SELECT count(*) FROM hold)
UNION ALL SELECT 'recon_exception', (SELECT count(*) FROM brk)
UNION ALL SELECT 'dq_result', (SELECT count(*) FROM dq)
UNION ALL SELECT 'fact_trade', (SELECT count(*) FROM fact_trade)
UNION ALL SELECT 'dim_pool', (SELECT count(*) FROM dim_pool)
UNION ALL SELECT 'dim_security', (SELECT count(*) FROM dim_security)
UNION ALL SELECT 'dim_client', (SELECT count(*) FROM dim_client)
UNION ALL SELECT 'dim_date', (
    SELECT date_diff('day', min(feed_date), max(feed_date)) + 1 FROM (
        SELECT feed_date FROM fact_price UNION ALL SELECT feed_date FROM fact_fx
        UNION ALL SELECT feed_date FROM fact_position_internal UNION ALL SELECT feed_date FROM fact_position_custodian
        UNION ALL SELECT feed_date FROM fact_trade UNION ALL SELECT feed_date FROM fact_cash))
