-- Places where at least 30% of a week's glasses have a point, from all pairs of points, and the source they have in common.
WITH RECURSIVE p AS (
  SELECT DISTINCT ON (point_id) point_id, glass_id, code, strftime(ts, '%G-%V') AS week, def_pnt_x AS x, def_pnt_y AS y
  FROM defect_points WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL AND ts IS NOT NULL
),
t AS (SELECT code, week, count(DISTINCT glass_id) AS total FROM p GROUP BY ALL HAVING count(DISTINCT glass_id) > 5),
near AS (
  SELECT a.code, a.week, a.point_id AS a, b.point_id AS b, b.glass_id FROM p a JOIN p b ON a.code = b.code AND a.week = b.week
  AND abs(a.x - b.x) < 9.1 AND round((a.x - b.x) ** 2 + (a.y - b.y) ** 2, 6) <= 81
),
r AS (
  SELECT near.code, near.week, a AS point_id, any_value(total) AS total FROM near JOIN t ON near.code = t.code AND near.week = t.week
  GROUP BY ALL HAVING count(DISTINCT glass_id) * 10 >= any_value(total) * 3
),
link AS (SELECT a, b FROM near WHERE a IN (SELECT point_id FROM r) AND b IN (SELECT point_id FROM r)),
reach AS (SELECT point_id AS a, point_id AS b FROM r UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
chain AS (SELECT a AS point_id, min(b) AS first FROM reach GROUP BY a),
place AS (SELECT r.code, r.week, first, avg(x) AS x, avg(y) AS y, any_value(total) AS total
          FROM chain JOIN r USING (point_id) JOIN p USING (point_id) GROUP BY r.code, r.week, first),
carrier AS (SELECT DISTINCT first, near.glass_id FROM near JOIN chain ON near.a = chain.point_id),
passed AS (
  SELECT glass_id, line AS source FROM glass_history WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL
  UNION SELECT glass_id, machine_id FROM glass_history WHERE machine IS DISTINCT FROM 'CST_SLOT' AND machine_id IS NOT NULL
),
glass AS (
  SELECT DISTINCT place.first, p.glass_id, carrier.glass_id IS NOT NULL AS own FROM place JOIN p ON place.code = p.code AND place.week = p.week
  LEFT JOIN carrier ON carrier.first = place.first AND carrier.glass_id = p.glass_id
),
size AS (SELECT first, count(*) FILTER (WHERE own) AS own, count(*) FILTER (WHERE NOT own) AS other FROM glass GROUP BY first),
lift AS (
  SELECT glass.first, source, round(count(*) FILTER (WHERE glass.own) / any_value(size.own)
         - coalesce(count(*) FILTER (WHERE NOT glass.own) / nullif(any_value(size.other), 0), 0), 9) AS lift
  FROM glass JOIN size ON glass.first = size.first JOIN passed ON glass.glass_id = passed.glass_id
  GROUP BY glass.first, source HAVING bool_or(glass.own)
),
best AS (SELECT DISTINCT ON (first) * FROM lift ORDER BY first, lift DESC, source)
SELECT code AS CODE, week AS WEEK, place.first AS FIRST_POINT_ID, x AS X, y AS Y, size.own AS GLASSES, total AS TOTAL_GLASSES, source AS SOURCE, lift AS LIFT
FROM place JOIN size ON place.first = size.first LEFT JOIN best ON place.first = best.first
