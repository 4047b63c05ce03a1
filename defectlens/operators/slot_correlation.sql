-- Detector L05: lines where the cassette slot number correlates with the per-glass quantity.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days)),
h AS (
  SELECT w.label AS win, g.*, CAST(g.machine_no AS DOUBLE) AS slot,
         CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END AS qty
  FROM glass_history g, a, w
  WHERE g.ts >= a.anchor - to_days(w.days - 1) AND g.machine = 'CST_SLOT' AND g.line IS NOT NULL
    AND regexp_full_match(g.machine_no, '[0-9]+(\.[0-9]+)?')
),
s AS (SELECT win, model, process, line, code, glass_id, slot, avg(qty) AS q FROM h GROUP BY ALL),
g AS (
  SELECT win, model, process, line, code, count(*) AS n,
         corr(slot, q) FILTER (WHERE q IS NOT NULL) AS r
  FROM s GROUP BY ALL
  HAVING count(*) >= 60 AND max(slot) > min(slot) AND max(q) > min(q)
)
SELECT 'MACHINE' AS TYPE, model AS MODEL, process AS PROCESS, line AS LINE, line || '_CST_SLOT_TREND' AS MACHINE_ID,
       code AS CODE, 'L05' AS LOGIC, win AS "WINDOW", n AS DATACOUNT, round_even(r, 2) AS "INDEX",
       CASE WHEN r > 0.5 THEN 'High' ELSE 'Med' END AS LEVEL,
       printf('Slot Trend Detected (Corr %.2f)', round_even(r, 2)) AS NOTE
FROM g WHERE r > 0.2
