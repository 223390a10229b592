-- uses: ctx
SELECT break_id, run_date, security_id, security_name, currency, recent_trade_ids, has_pending_trade,
    price_missing, price_stale, price_outlier, price_bad, fx_missing
FROM ctx
