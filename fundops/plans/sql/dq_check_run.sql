-- uses: dq
SELECT run_date, check_name, severity, records_checked, records_failed, pass_rate, detail FROM dq
