-- uses: brk
SELECT s.severity, CAST(s.sort_order AS INTEGER) AS sort_order,
    CAST(count(brk.break_id) AS BIGINT) AS break_count
FROM (VALUES ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3)) AS s(severity, sort_order)
LEFT JOIN brk ON brk.severity = s.severity
GROUP BY s.severity, s.sort_order
