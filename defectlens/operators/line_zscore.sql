-- Detector L01: lines whose mean per-glass quantity exceeds their process by a z-score, per window.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days)),
h AS (
  SELECT w.label AS win, g.*, CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END AS qty
  FROM glass_history g, a, w
  WHERE g.ts >= a.anchor - to_days(w.days - 1) AND g.machine IS DISTINCT FROM 'CST_SLOT' AND g.line IS NOT NULL
),
s AS (SELECT win, model, process, line, code, glass_id, avg(qty) AS q FROM h GROUP BY ALL HAVING count(qty) > 0),
grp AS (SELECT win, model, process, line, code, avg(q) AS m, count(q) AS n FROM s GROUP BY ALL),
base AS (SELECT win, model, process, code, avg(q) AS b, stddev_samp(q) AS sd FROM s GROUP BY ALL),
z AS (
  SELECT grp.*, base.b, (m - b) / CASE WHEN sd = 0 THEN 1e-9 ELSE sd END AS z
  FROM grp JOIN base USING (win, model, process, code)
  WHERE n >= 30 AND m - b >= 0.5
)
SELECT 'LINE' AS TYPE, model AS MODEL, process AS PROCESS, line AS LINE, line AS MACHINE_ID, code AS CODE,
       'L01' AS LOGIC, win AS "WINDOW", n AS DATACOUNT, round_even(z, 2) AS "INDEX",
       CASE WHEN z > 2 THEN 'High' WHEN z > 1 THEN 'Med' ELSE 'Low' END AS LEVEL,
       printf('Line DPU %.2f (Global %.2f)', round_even(m, 2), round_even(b, 2)) AS NOTE
FROM z
