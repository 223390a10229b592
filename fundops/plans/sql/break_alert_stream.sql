-- uses: brk
SELECT run_date, pool_id, count(*) AS high_breaks, max(mv_impact_cad) AS max_impact_cad,
    CAST(sum(CAST(mv_impact_cad AS DECIMAL(38, 2))) AS DOUBLE) AS total_impact_cad
FROM brk WHERE severity = 'HIGH' GROUP BY run_date, pool_id
