-- Distinct points and glasses per code, ISO week and panel position, with the position's share.
WITH p AS (
  SELECT DISTINCT point_id, glass_id, code, strftime(ts, '%G-%V') AS week,
         regexp_extract(panel_id, '[^-]*$') AS panel
  FROM defect_points WHERE panel_id IS NOT NULL AND ts IS NOT NULL
),
z AS (SELECT code, week, panel, count(DISTINCT point_id) AS pts, count(DISTINCT glass_id) AS gl FROM p GROUP BY ALL)
SELECT code AS CODE, week AS WEEK, panel AS PANEL, pts AS POINTS, gl AS GLASSES,
       pts / sum(pts) OVER (PARTITION BY code, week) AS SHARE
FROM z
