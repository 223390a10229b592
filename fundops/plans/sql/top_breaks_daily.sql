-- uses: brk
SELECT run_date, CAST(rank_in_day AS INTEGER) AS rank_in_day, break_id, pool_id, security_id, break_type,
    mv_impact_cad, severity
FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY mv_impact_cad DESC NULLS LAST, break_id) AS rank_in_day
      FROM brk)
WHERE rank_in_day <= 5
