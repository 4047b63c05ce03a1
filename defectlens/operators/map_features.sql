-- Shape features of each drill request's stacked defect map.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
units AS (SELECT DISTINCT machine_id FROM glass_history),
r AS (
  SELECT q.*, CASE window_label WHEN '01W' THEN 7 WHEN '02W' THEN 14 WHEN '03W' THEN 21 WHEN '04W' THEN 28
                                WHEN '05W' THEN 35 ELSE 7 END AS days,
         q.machine_id IN (SELECT machine_id FROM units) AS known
  FROM drill_requests q
),
fg AS (
  SELECT DISTINCT r.request_id, h.glass_id
  FROM r, a, glass_history h
  WHERE h.model = r.model AND h.process = r.process AND h.code = r.code
    AND h.ts >= a.anchor - to_days(r.days - 1)
    AND CASE WHEN r.known THEN h.machine_id = r.machine_id
             WHEN coalesce(r.line, '') <> '' THEN h.line = r.line ELSE TRUE END
),
n AS (SELECT request_id, count(*) AS n FROM fg GROUP BY ALL),
pts AS (
  SELECT fg.request_id, p.def_pnt_x AS x, p.def_pnt_y AS y,
         CAST(floor((p.def_pnt_x + 900) / 18) AS INTEGER) AS mx, CAST(floor((p.def_pnt_y + 750) / 15) AS INTEGER) AS my,
         CASE WHEN p.def_pnt_x IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_x + 900) / 300), 0), 5) AS INTEGER) END AS zx,
         CASE WHEN p.def_pnt_y IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_y + 750) / 250), 0), 5) AS INTEGER) END AS zy
  FROM fg JOIN r USING (request_id) JOIN defect_points p ON p.glass_id = fg.glass_id AND p.code = r.code
),
used AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (
  SELECT request_id, count(x) FILTER (WHERE y IS NOT NULL) AS points,
         stddev_samp(x) FILTER (WHERE y IS NOT NULL) AS sx, stddev_samp(y) FILTER (WHERE x IS NOT NULL) AS sy,
         max(x) FILTER (WHERE y IS NOT NULL) - min(x) FILTER (WHERE y IS NOT NULL) AS rx,
         max(y) FILTER (WHERE x IS NOT NULL) - min(y) FILTER (WHERE x IS NOT NULL) AS ry,
         coalesce(count(*) FILTER (WHERE zx = 0 AND y IS NOT NULL) / nullif(count(x) FILTER (WHERE y IS NOT NULL), 0), 0.0) AS sl,
         coalesce(count(*) FILTER (WHERE zx = 5 AND y IS NOT NULL) / nullif(count(x) FILTER (WHERE y IS NOT NULL), 0), 0.0) AS sr,
         coalesce(count(*) FILTER (WHERE zx IN (0, 5) AND y IS NOT NULL) / nullif(count(x) FILTER (WHERE y IS NOT NULL), 0), 0.0) AS slr,
         coalesce(count(*) FILTER (WHERE zy = 5 AND x IS NOT NULL) / nullif(count(x) FILTER (WHERE y IS NOT NULL), 0), 0.0) AS st,
         coalesce(count(*) FILTER (WHERE zy = 0 AND x IS NOT NULL) / nullif(count(x) FILTER (WHERE y IS NOT NULL), 0), 0.0) AS sb
  FROM pts GROUP BY ALL
),
cells0 AS (
  SELECT request_id, mx, my, count(*) AS c, max(x) - min(x) AS prx, max(y) - min(y) AS pry
  FROM used GROUP BY request_id, mx, my
),
cells AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY c DESC, mx, my) AS rn FROM cells0)
SELECT f.request_id AS REQUEST_ID, n.n AS N, f.points AS POINTS, c.c AS PEAK, c.mx AS PEAK_X, c.my AS PEAK_Y,
       f.sx AS STD_X, f.sy AS STD_Y, f.rx AS RANGE_X, f.ry AS RANGE_Y, c.prx AS PEAK_RANGE_X, c.pry AS PEAK_RANGE_Y,
       f.sl AS SHARE_LEFT, f.sr AS SHARE_RIGHT, f.slr AS SHARE_LR, f.st AS SHARE_TOP, f.sb AS SHARE_BOTTOM
FROM f JOIN n USING (request_id) LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c USING (request_id)
