-- Units each glass visited, ordered by its first time at each.
WITH u AS (SELECT glass_id, machine_id, min(ts) AS t0 FROM glass_history WHERE ts IS NOT NULL GROUP BY ALL),
s AS (SELECT glass_id, min(ts) AS f, max(ts) AS l FROM glass_history WHERE ts IS NOT NULL GROUP BY ALL)
SELECT glass_id AS GLASS_ID, list(machine_id ORDER BY t0, machine_id) AS ROUTE, count(*) AS UNITS,
       any_value(f) AS FIRST_TS, any_value(l) AS LAST_TS
FROM u JOIN s USING (glass_id) GROUP BY glass_id
