-- Pattern of every single glass's own defect map per code (N = 1).
WITH pts AS (
  SELECT DISTINCT p.point_id, p.glass_id, p.code, p.def_pnt_x AS x, p.def_pnt_y AS y,
         CAST(floor((p.def_pnt_x + 900) / 18) AS INTEGER) AS mx, CAST(floor((p.def_pnt_y + 750) / 15) AS INTEGER) AS my,
         CASE WHEN p.def_pnt_x IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_x + 900) / 300), 0), 5) AS INTEGER) END AS zx,
         CASE WHEN p.def_pnt_y IS NOT NULL THEN CAST(least(greatest(floor((p.def_pnt_y + 750) / 250), 0), 5) AS INTEGER) END AS zy
  FROM defect_points p WHERE p.def_pnt_x IS NOT NULL AND p.def_pnt_y IS NOT NULL
),
n AS (SELECT DISTINCT glass_id, code, 1 AS n FROM pts),
used AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (
  SELECT glass_id, code, count(*) AS points, stddev_samp(x) AS sx, stddev_samp(y) AS sy, max(x) - min(x) AS rx, max(y) - min(y) AS ry,
         count(*) FILTER (WHERE zx = 0) / count(*) AS sl, count(*) FILTER (WHERE zx = 5) / count(*) AS sr,
         count(*) FILTER (WHERE zx IN (0, 5)) / count(*) AS slr, count(*) FILTER (WHERE zy = 5) / count(*) AS st,
         count(*) FILTER (WHERE zy = 0) / count(*) AS sb
  FROM used GROUP BY glass_id, code
),
cells0 AS (SELECT glass_id, code, mx, my, count(*) AS c, max(x) - min(x) AS prx, max(y) - min(y) AS pry FROM used GROUP BY glass_id, code, mx, my),
cells AS (SELECT *, row_number() OVER (PARTITION BY glass_id, code ORDER BY c DESC, mx, my) AS rn FROM cells0),
allk AS (SELECT DISTINCT glass_id, code FROM pts),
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
  FROM allk JOIN n USING (glass_id, code) LEFT JOIN f USING (glass_id, code) LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c USING (glass_id, code)
)
SELECT glass_id AS GLASS_ID, code AS CODE, points AS POINTS, pattern AS PATTERN FROM lab
