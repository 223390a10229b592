-- uses: brk, tri, cal
WITH kd AS (
    SELECT b.pool_id, b.security_id, b.break_type, cal.day_index, min(t.root_cause) AS cause, min(t.owner_team) AS team
    FROM brk AS b JOIN cal ON cal.cal_date = b.run_date JOIN tri AS t ON t.break_id = b.break_id
    GROUP BY b.pool_id, b.security_id, b.break_type, cal.day_index
), isl AS (
    SELECT *, day_index - row_number() OVER (PARTITION BY pool_id, security_id, break_type ORDER BY day_index) AS island
    FROM kd
), ep AS (
    SELECT arg_min(cause, day_index) AS root_cause, arg_min(team, day_index) AS owner_team, count(*) AS days,
        max(day_index) = (SELECT max(day_index) FROM cal) AS still_open
    FROM isl GROUP BY pool_id, security_id, break_type, island
)
SELECT root_cause, owner_team, count(*) AS episodes, count(*) FILTER (WHERE NOT still_open) AS cleared,
    count(*) FILTER (WHERE still_open) AS still_open,
    count(*) FILTER (WHERE NOT still_open AND days = 1) AS cleared_after_one_day,
    avg(days) FILTER (WHERE NOT still_open) AS mean_days, CAST(max(days) AS INTEGER) AS longest_days
FROM ep GROUP BY root_cause, owner_team
