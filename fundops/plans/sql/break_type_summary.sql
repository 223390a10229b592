-- uses: brk
SELECT trim(break_type) AS break_type, count(*) AS break_count FROM brk
WHERE trim(break_type) IS NOT NULL AND trim(break_type) <> '' GROUP BY trim(break_type)
UNION ALL
SELECT 'TOTAL', count(*) FROM brk
