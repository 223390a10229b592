-- uses: brk
SELECT break_type,
    array_to_string(list_transform(string_split(lower(break_type), '_'), lambda w: upper(w[1]) || w[2:]), ' ') AS label,
    count(*) AS break_count
FROM brk GROUP BY break_type
