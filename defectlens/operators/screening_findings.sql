-- Screening findings of the five detectors over the five trailing windows,
-- written for DuckDB over the table glass_history. Used by the tests as an
-- independent statement of what the screening returns.
WITH h AS (
  SELECT glass_id, model, ts, process, line, machine, machine_no, machine_id, code,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history
),
anchor AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS a FROM glass_history),
wins AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) AS t(win, days)),
sl AS (
  SELECT w.win, h.* FROM h, anchor, wins w
  WHERE h.ts >= anchor.a - to_days(CAST(w.days - 1 AS INTEGER)) AND h.line IS NOT NULL
),
g1 AS (
  SELECT win, model, process, line, code, glass_id, avg(q) AS q FROM sl
  WHERE machine IS DISTINCT FROM 'CST_SLOT'
  GROUP BY win, model, process, line, code, glass_id HAVING count(q) > 0
),
l01 AS (
  SELECT 'LINE' AS t, g.model, g.process, g.line, g.line AS mid, g.code, 'L01' AS logic, g.win,
         g.n, (g.m - b.b) / CASE WHEN b.s = 0 THEN 1e-9 ELSE b.s END AS z, g.m, b.b
  FROM (SELECT win, model, process, line, code, avg(q) AS m, count(q) AS n FROM g1
        GROUP BY win, model, process, line, code) g
  JOIN (SELECT win, model, process, code, avg(q) AS b, stddev_samp(q) AS s FROM g1
        GROUP BY win, model, process, code) b USING (win, model, process, code)
  WHERE g.n >= 30 AND g.m - b.b >= 0.5
),
g2 AS (
  SELECT win, model, process, line, machine, machine_no, machine_id, code, glass_id, avg(q) AS q FROM sl
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND machine IS NOT NULL AND machine_no IS NOT NULL
  GROUP BY win, model, process, line, machine, machine_no, machine_id, code, glass_id HAVING count(q) > 0
),
l02 AS (
  SELECT 'MACHINE' AS t, g.model, g.process, g.line, g.machine_id AS mid, g.code, 'L02' AS logic, g.win,
         g.n, (g.m - b.b) / CASE WHEN b.s = 0 THEN 1e-9 ELSE b.s END AS z, g.m, b.b
  FROM (SELECT win, model, process, line, machine, machine_no, machine_id, code, avg(q) AS m, count(q) AS n
        FROM g2 GROUP BY win, model, process, line, machine, machine_no, machine_id, code) g
  JOIN (SELECT win, model, process, line, machine, code, avg(q) AS b, stddev_samp(q) AS s FROM g2
        GROUP BY win, model, process, line, machine, code) b USING (win, model, process, line, machine, code)
  WHERE g.n >= 30 AND g.m - b.b >= 1.0
),
samples3 AS (
  SELECT model, process, line, machine_id, code, glass_id, ts, avg(q) AS v FROM h
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL AND machine_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY model, process, line, machine_id, code, glass_id, ts
),
daily AS (
  SELECT model, process, line, machine_id, code, CAST(ts AS DATE) AS day, count(v) AS samples, avg(v) AS dd
  FROM samples3 GROUP BY model, process, line, machine_id, code, CAST(ts AS DATE) HAVING count(v) >= 30
),
dw AS (
  SELECT w.win, d.* FROM daily d, anchor, wins w
  WHERE CAST(d.day AS TIMESTAMP) >= anchor.a - to_days(CAST(w.days - 1 AS INTEGER))
),
ds AS (
  SELECT dw.*, count(dd) OVER u AS n, avg(dd) OVER u AS mu, stddev_samp(dd) OVER u AS sd,
         min(dd) OVER u AS lo, max(dd) OVER u AS hi
  FROM dw WINDOW u AS (PARTITION BY win, model, process, line, machine_id, code)
),
dz AS (
  SELECT *, (dd - mu) / sd AS z FROM ds WHERE n >= 3 AND hi > lo
),
l03 AS (
  SELECT 'MACHINE' AS t, model, process, line, machine_id AS mid, code, 'L03' AS logic, win, n, z, dd, day
  FROM (SELECT *, row_number() OVER (PARTITION BY win, model, process, line, machine_id, code
                                     ORDER BY z DESC, day ASC) AS rn FROM dz)
  WHERE rn = 1 AND z > 1
),
g4 AS (
  SELECT win, model, process, line, code, glass_id,
         CASE WHEN count(q) > 0 THEN avg(q) END AS q,
         arg_min(machine_no, (ts, machine_no)) FILTER (WHERE machine = 'VCD') AS vcd,
         arg_min(machine_no, (ts, machine_no)) FILTER (WHERE machine = 'SHP') AS shp
  FROM sl
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND process LIKE '%PHT%'
  GROUP BY win, model, process, line, code, glass_id
),
l04 AS (
  SELECT 'INTERACTION' AS t, g.model, g.process, g.line, g.line || '_VCD' || g.vcd || '+SHP' || g.shp AS mid,
         g.code, 'L04' AS logic, g.win, g.n,
         (g.m - b.b) / CASE WHEN b.s = 0 THEN 1e-9 ELSE b.s END AS z, g.m, b.b
  FROM (SELECT win, model, process, line, code, vcd, shp, avg(q) AS m, count(q) AS n FROM g4
        WHERE vcd IS NOT NULL AND shp IS NOT NULL GROUP BY win, model, process, line, code, vcd, shp) g
  JOIN (SELECT win, model, process, line, code, avg(q) AS b, stddev_samp(q) AS s FROM g4
        GROUP BY win, model, process, line, code) b USING (win, model, process, line, code)
  WHERE g.n >= 10 AND g.m - b.b >= 0.5
    AND (g.m - b.b) / CASE WHEN b.s = 0 THEN 1e-9 ELSE b.s END > 0.1
),
s5 AS (
  SELECT win, model, process, line, code, glass_id, CAST(machine_no AS DOUBLE) AS slot,
         avg(q) AS q
  FROM sl
  WHERE machine = 'CST_SLOT' AND regexp_full_match(machine_no, '[0-9]+(\.[0-9]+)?')
  GROUP BY win, model, process, line, code, glass_id, CAST(machine_no AS DOUBLE)
),
l05 AS (
  SELECT 'MACHINE' AS t, model, process, line, line || '_CST_SLOT_TREND' AS mid, code, 'L05' AS logic, win,
         n, r AS z
  FROM (
    SELECT win, model, process, line, code, count(*) AS n,
           min(slot) AS slo, max(slot) AS shi, min(q) AS qlo, max(q) AS qhi,
           covar_samp(slot, q) FILTER (WHERE q IS NOT NULL)
             / (stddev_samp(slot) FILTER (WHERE q IS NOT NULL) * stddev_samp(q)) AS r
    FROM s5 GROUP BY win, model, process, line, code
  )
  WHERE n >= 60 AND shi > slo AND qhi > qlo AND r > 0.2
),
allz AS (
  SELECT t, model, process, line, mid, code, logic, win, n, z,
         CASE WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Med' ELSE 'Low' END AS level,
         'Line DPU ' || printf('%.2f', m) || ' (Global ' || printf('%.2f', b) || ')' AS note0,
         m, b, NULL::DOUBLE AS dd, NULL::DATE AS day FROM l01
  UNION ALL
  SELECT t, model, process, line, mid, code, logic, win, n, z,
         CASE WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Med' ELSE 'Low' END,
         NULL, m, b, NULL, NULL FROM l02
  UNION ALL
  SELECT t, model, process, line, mid, code, logic, win, n, z,
         CASE WHEN z > 3 THEN 'High' WHEN z > 2 THEN 'Med' ELSE 'Low' END,
         NULL, NULL, NULL, dd, day FROM l03
  UNION ALL
  SELECT t, model, process, line, mid, code, logic, win, n, z,
         CASE WHEN z > 3 THEN 'High' WHEN z > 2 THEN 'Med' ELSE 'Low' END,
         NULL, m, b, NULL, NULL FROM l04
  UNION ALL
  SELECT t, model, process, line, mid, code, logic, win, n, z,
         CASE WHEN z > 0.5 THEN 'High' ELSE 'Med' END,
         NULL, NULL, NULL, NULL, NULL FROM l05
),
rounded AS (
  SELECT *,
    (CASE WHEN z * 100 - floor(z * 100) = 0.5 THEN 2 * round(z * 50) ELSE round(z * 100) END) / 100 + 0.0 AS zr,
    (CASE WHEN m * 100 - floor(m * 100) = 0.5 THEN 2 * round(m * 50) ELSE round(m * 100) END) / 100 + 0.0 AS mr,
    (CASE WHEN b * 100 - floor(b * 100) = 0.5 THEN 2 * round(b * 50) ELSE round(b * 100) END) / 100 + 0.0 AS br,
    (CASE WHEN dd * 100 - floor(dd * 100) = 0.5 THEN 2 * round(dd * 50) ELSE round(dd * 100) END) / 100 + 0.0 AS ddr
  FROM allz
)
SELECT t AS "TYPE", model AS MODEL, process AS PROCESS, line AS LINE, mid AS MACHINE_ID, code AS CODE,
       logic AS LOGIC, win AS "WINDOW", CAST(n AS BIGINT) AS DATACOUNT, zr AS "INDEX", level AS LEVEL,
       CASE logic
         WHEN 'L01' THEN 'Line DPU ' || printf('%.2f', mr) || ' (Global ' || printf('%.2f', br) || ')'
         WHEN 'L02' THEN 'Unit DPU ' || printf('%.2f', mr) || ' (Local ' || printf('%.2f', br) || ')'
         WHEN 'L03' THEN 'Max Outlier: ' || strftime(day, '%Y-%m-%d') || ' (Z ' || printf('%.2f', zr)
                         || ', Daily ' || printf('%.2f', ddr) || ')'
         WHEN 'L04' THEN 'Inter. DPU ' || printf('%.2f', mr) || ' (Line ' || printf('%.2f', br) || ')'
         ELSE 'Slot Trend Detected (Corr ' || printf('%.2f', zr) || ')'
       END AS NOTE
FROM rounded
