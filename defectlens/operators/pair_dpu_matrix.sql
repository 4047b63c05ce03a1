-- Every VCD x SHP unit pair against its line per trailing window, without gates.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days)),
h AS (
  SELECT w.label AS win, g.*, CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END AS qty
  FROM glass_history g, a, w
  WHERE g.ts >= a.anchor - to_days(w.days - 1) AND g.process LIKE '%PHT%'
    AND g.machine IS DISTINCT FROM 'CST_SLOT' AND g.line IS NOT NULL
),
p AS (
  SELECT win, glass_id, model, process, line, code,
         (list(machine_no ORDER BY ts NULLS LAST, machine_no NULLS LAST) FILTER (WHERE machine = 'VCD'))[1] AS vcd,
         (list(machine_no ORDER BY ts NULLS LAST, machine_no NULLS LAST) FILTER (WHERE machine = 'SHP'))[1] AS shp,
         avg(qty) AS q
  FROM h GROUP BY ALL
),
base AS (SELECT win, model, process, line, code, avg(q) AS b, stddev_samp(q) AS sd FROM p GROUP BY ALL),
grp AS (
  SELECT win, model, process, line, code, vcd, shp, avg(q) AS m, count(q) AS n
  FROM p WHERE vcd IS NOT NULL AND shp IS NOT NULL GROUP BY ALL
)
SELECT win AS "WINDOW", model AS MODEL, process AS PROCESS, line AS LINE, code AS CODE, vcd AS VCD_NO,
       shp AS SHP_NO, n AS GLASSES, m AS PAIR_DPU, b AS LINE_DPU, sd AS LINE_STD,
       (m - b) / CASE WHEN sd = 0 THEN 1e-9 ELSE sd END AS Z
FROM grp JOIN base USING (win, model, process, line, code)
