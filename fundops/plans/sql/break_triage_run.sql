-- uses: tri
SELECT break_id, run_date, root_cause, owner_team, priority,
    CASE root_cause
             WHEN 'DATA_ENTRY_ERROR' THEN 'Only the custodian shows this position. Data management compares the trade tickets with the book and enters what is absent.'
             WHEN 'UNSETTLED_TRADE' THEN 'Open trades explain the difference. Trade settlement chases them; the break should close on settlement day.'
             WHEN 'FX_MISMATCH' THEN 'The impact could not be converted for lack of a rate. Load the currency''s rate, then size the break again.'
             WHEN 'PRICING_ERROR' THEN 'The price behind this impact is flagged. Pricing checks it first, as the break may be smaller than it looks.'
             WHEN 'TIMING_DIFFERENCE' THEN 'Both sides hold the security in different amounts. Compare with tomorrow''s custodian file before changing anything.'
             WHEN 'CORPORATE_ACTION' THEN 'The quantities differ by a ratio that an event would give. Custody looks up the event''s terms and effective date.'
             WHEN 'UNKNOWN' THEN 'None of the signals applies. Fund accounting traces the position back to the last day on which both sides agreed.'
    END AS resolution_note,
    'rule' AS mode
FROM tri
