-- Detector L03: each unit's most abnormal qualifying day within each trailing window.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days)),
h AS (
  SELECT w.label AS win, g.*, CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END AS qty
  FROM glass_history g, a, w
  WHERE g.ts >= a.anchor - to_days(w.days - 1) AND g.machine IS DISTINCT FROM 'CST_SLOT'
    AND g.line IS NOT NULL AND g.machine_id IS NOT NULL
),
s AS (SELECT win, model, process, line, machine_id, code, glass_id, ts, avg(qty) AS v FROM h GROUP BY ALL),
d AS (
  SELECT win, model, process, line, machine_id, code, CAST(ts AS DATE) AS day, avg(v) AS dpu
  FROM s GROUP BY win, model, process, line, machine_id, code, CAST(ts AS DATE) HAVING count(v) >= 30
),
u AS (
  SELECT win, model, process, line, machine_id, code, avg(dpu) AS um, stddev_samp(dpu) AS us, count(*) AS days
  FROM d GROUP BY ALL HAVING count(*) >= 3 AND max(dpu) > min(dpu)
),
z AS (
  SELECT d.*, u.days, (d.dpu - u.um) / u.us AS z,
         row_number() OVER (PARTITION BY d.win, d.model, d.process, d.line, d.machine_id, d.code
                            ORDER BY (d.dpu - u.um) / u.us DESC, d.day) AS rn
  FROM d JOIN u USING (win, model, process, line, machine_id, code)
)
SELECT 'MACHINE' AS TYPE, model AS MODEL, process AS PROCESS, line AS LINE, machine_id AS MACHINE_ID, code AS CODE,
       'L03' AS LOGIC, win AS "WINDOW", days AS DATACOUNT, round_even(z, 2) AS "INDEX",
       CASE WHEN z > 3 THEN 'High' WHEN z > 2 THEN 'Med' ELSE 'Low' END AS LEVEL,
       printf('Max Outlier: %s (Z %.2f, Daily %.2f)', strftime(day, '%Y-%m-%d'), round_even(z, 2),
              round_even(dpu, 2)) AS NOTE
FROM z WHERE rn = 1 AND z > 1
