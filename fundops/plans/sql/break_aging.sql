-- uses: brk, cal
WITH kd AS (
    SELECT DISTINCT b.pool_id, b.security_id, b.break_type, b.run_date, cal.day_index
    FROM brk AS b JOIN cal ON cal.cal_date = b.run_date
), isl AS (
    SELECT *, day_index - row_number() OVER (PARTITION BY pool_id, security_id, break_type ORDER BY day_index) AS island
    FROM kd
), runs AS (
    SELECT *, min(run_date) OVER (PARTITION BY pool_id, security_id, break_type, island) AS first_seen,
        CAST(day_index - min(day_index) OVER (PARTITION BY pool_id, security_id, break_type, island) + 1 AS INTEGER)
            AS age_days
    FROM isl
)
SELECT b.break_id, b.run_date, b.pool_id, b.security_id, b.break_type, r.first_seen, r.age_days
FROM brk AS b LEFT JOIN runs AS r
  ON r.pool_id IS NOT DISTINCT FROM b.pool_id AND r.security_id IS NOT DISTINCT FROM b.security_id
 AND r.break_type IS NOT DISTINCT FROM b.break_type AND r.run_date = b.run_date
