-- uses: tri
SELECT t.owner_team, count(*) AS break_count
FROM brk AS b LEFT JOIN tri AS t ON t.break_id = b.break_id GROUP BY t.owner_team
