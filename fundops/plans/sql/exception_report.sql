-- uses: tri
SELECT b.run_date, b.break_id, b.pool_id, b.security_id, b.break_type, b.qty_diff, b.mv_impact_cad, b.severity,
    t.root_cause, t.owner_team, t.priority, b.status,
    CAST(row_number() OVER (PARTITION BY b.run_date ORDER BY b.mv_impact_cad DESC NULLS LAST, b.break_id) AS INTEGER)
        AS rank_in_day
FROM brk AS b LEFT JOIN tri AS t ON t.break_id = b.break_id
