-- uses: brk
SELECT run_date, count(*) FILTER (WHERE status = 'OPEN') AS open_breaks FROM brk GROUP BY run_date
