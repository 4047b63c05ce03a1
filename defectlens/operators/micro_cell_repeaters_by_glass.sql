-- Micro cells hit on at least 30% of a code's mapped glasses in an ISO week (weeks with over 5 glasses).
WITH p AS (
  SELECT glass_id, code, strftime(ts, '%G-%V') AS week,
         CAST(floor((def_pnt_x + 900) / 18) AS INTEGER) AS mx, CAST(floor((def_pnt_y + 750) / 15) AS INTEGER) AS my
  FROM defect_points WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL AND ts IS NOT NULL
),
t AS (SELECT code, week, count(DISTINCT glass_id) AS tg FROM p GROUP BY ALL),
c AS (SELECT code, week, mx, my, count(DISTINCT glass_id) AS g FROM p GROUP BY ALL)
SELECT c.code AS CODE, c.week AS WEEK, mx AS MICRO_GRID_X, my AS MICRO_GRID_Y, g AS GLASSES, tg AS TOTAL_GLASSES,
       g / tg AS SHARE
FROM c JOIN t USING (code, week)
WHERE tg > 5 AND g / tg >= 0.3
