-- uses: tri
SELECT CAST(row_number() OVER (ORDER BY b.mv_impact_cad DESC NULLS LAST, b.break_id) AS INTEGER) AS overall_rank,
    b.break_id, b.run_date, b.pool_id, b.security_id, s.name AS security_name, b.break_type, b.severity,
    b.mv_impact_cad, t.root_cause, t.owner_team
FROM brk AS b
LEFT JOIN dim_security AS s ON s.security_id = b.security_id
LEFT JOIN tri AS t ON t.break_id = b.break_id
ORDER BY b.mv_impact_cad DESC NULLS LAST, b.break_id
LIMIT 8
