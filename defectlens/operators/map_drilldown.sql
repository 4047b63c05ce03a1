-- Defect points behind each drill request with grid cells and the pattern of its stacked map.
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
  SELECT fg.request_id, p.glass_id, p.panel_id, p.ts, p.code, p.def_pnt_x AS x, p.def_pnt_y AS y,
         CAST(floor((p.def_pnt_x + 900) / 18) AS INTEGER) AS mx, CAST(floor((p.def_pnt_y + 750) / 15) AS INTEGER) AS my,
         CASE WHEN p.def_pnt_x IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_x + 900) / 300), 0), 5) AS INTEGER) END AS zx,
         CASE WHEN p.def_pnt_y IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_y + 750) / 250), 0), 5) AS INTEGER) END AS zy
  FROM fg JOIN r USING (request_id) JOIN defect_points p ON p.glass_id = fg.glass_id AND p.code = r.code
),
used AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (
  SELECT request_id, count(*) AS points, stddev_samp(x) AS sx, stddev_samp(y) AS sy, max(x) - min(x) AS rx, max(y) - min(y) AS ry,
         count(*) FILTER (WHERE zx = 0) / count(*) AS sl, count(*) FILTER (WHERE zx = 5) / count(*) AS sr,
         count(*) FILTER (WHERE zx IN (0, 5)) / count(*) AS slr, count(*) FILTER (WHERE zy = 5) / count(*) AS st,
         count(*) FILTER (WHERE zy = 0) / count(*) AS sb
  FROM used GROUP BY request_id
),
cells0 AS (SELECT request_id, mx, my, count(*) AS c, max(x) - min(x) AS prx, max(y) - min(y) AS pry FROM used GROUP BY request_id, mx, my),
cells AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY c DESC, mx, my) AS rn FROM cells0),
allk AS (SELECT DISTINCT request_id FROM pts),
lab AS (
  SELECT allk.*, coalesce(f.points, 0) AS points,
         CASE WHEN coalesce(f.points, 0) = 0 THEN 'Normal'
              WHEN n.n > 5 AND c.c / n.n >= 0.3 THEN 'Repeater'
              WHEN f.sx IS NULL OR f.sy IS NULL THEN 'Spot'
              WHEN f.sx < 18 AND f.ry > 750 THEN 'Line_Vertical'
              WHEN f.sy < 15 AND f.rx > 900 THEN 'Line_Horizontal'
              WHEN c.c >= 30 THEN CASE WHEN c.prx > 0 AND c.pry > 0 AND greatest(c.prx, c.pry) / least(c.prx, c.pry) > 3
                                       THEN 'Scratch' ELSE 'Spot' END
              WHEN f.slr > 0.5 THEN 'LR_Side'
              WHEN f.sl > 0.25 THEN 'Left'
              WHEN f.sr > 0.25 THEN 'Right'
              WHEN f.st > 0.25 THEN 'Top'
              WHEN f.sb > 0.25 THEN 'Bottom'
              ELSE 'Random' END AS pattern
  FROM allk JOIN n USING (request_id) LEFT JOIN f USING (request_id) LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c USING (request_id)
)
SELECT pts.request_id AS REQUEST_ID, pts.glass_id AS GLASS_ID, pts.panel_id AS PANEL_ID, pts.ts AS "TIMESTAMP",
       pts.x AS DEF_PNT_X, pts.y AS DEF_PNT_Y, pts.code AS CODE, pts.mx AS MICRO_GRID_X, pts.my AS MICRO_GRID_Y,
       pts.zx AS MACRO_GRID_X, pts.zy AS MACRO_GRID_Y, 6 * pts.zy + pts.zx + 1 AS MACRO_ID, lab.pattern AS PATTERN,
       r.model AS MODEL, r.process AS PROCESS, r.line AS LINE, r.machine_id AS MACHINE_ID, r.logic AS LOGIC,
       r.window_label AS "WINDOW"
FROM pts JOIN lab USING (request_id) JOIN r USING (request_id)
