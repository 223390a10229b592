-- uses: ctx
-- Rule-based triage: first matching rule gives cause and owner; priority follows severity.
tri AS (
    SELECT break_id, run_date,
        CASE WHEN break_type = 'MISSING_IN_INTERNAL' THEN 'DATA_ENTRY_ERROR'
             WHEN has_pending_trade THEN 'UNSETTLED_TRADE'
             WHEN fx_missing THEN 'FX_MISMATCH'
             WHEN price_missing OR price_bad THEN 'PRICING_ERROR'
             WHEN break_type = 'MISSING_IN_CUSTODIAN' THEN 'TIMING_DIFFERENCE'
             WHEN break_type = 'QUANTITY_MISMATCH' THEN 'TIMING_DIFFERENCE'
             ELSE 'UNKNOWN' END AS root_cause,
        CASE WHEN break_type = 'MISSING_IN_INTERNAL' THEN 'Data Management'
             WHEN has_pending_trade THEN 'Trade Settlement'
             WHEN fx_missing THEN 'Pricing'
             WHEN price_missing OR price_bad THEN 'Pricing'
             WHEN break_type = 'MISSING_IN_CUSTODIAN' THEN 'Custody'
             ELSE 'Fund Accounting' END AS owner_team,
        CASE WHEN severity = 'HIGH' THEN 'P1' WHEN severity = 'MEDIUM' THEN 'P2' ELSE 'P3' END AS priority
    FROM ctx
)
