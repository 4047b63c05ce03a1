-- Distinct points and glasses per code, ISO week of the point and macro zone, with the zone's share.
WITH p AS (
  SELECT DISTINCT point_id, glass_id, code, ts,
         6 * CASE WHEN def_pnt_y IS NOT NULL THEN CAST(least(greatest(floor((def_pnt_y + 750) / 250), 0), 5) AS INTEGER) END
           + CASE WHEN def_pnt_x IS NOT NULL THEN CAST(least(greatest(floor((def_pnt_x + 900) / 300), 0), 5) AS INTEGER) END + 1 AS zone,
         strftime(ts, '%G-%V') AS week
  FROM defect_points WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL AND ts IS NOT NULL
),
z AS (SELECT code, week, zone, count(DISTINCT point_id) AS pts, count(DISTINCT glass_id) AS gl FROM p GROUP BY ALL)
SELECT code AS CODE, week AS WEEK, zone AS MACRO_ID, pts AS POINTS, gl AS GLASSES,
       pts / sum(pts) OVER (PARTITION BY code, week) AS SHARE
FROM z
