-- uses: dq
SELECT run_date, check_name, severity, records_checked, records_failed, pass_rate FROM dq
WHERE run_date IN (
    SELECT feed_date FROM fact_price UNION SELECT feed_date FROM fact_fx UNION SELECT feed_date FROM fact_trade
    UNION SELECT feed_date FROM fact_position_internal UNION SELECT feed_date FROM fact_position_custodian
    UNION SELECT feed_date FROM fact_cash)
