-- Daily mean per-glass quantity per unit and code on days with at least 30 samples.
WITH h AS (
  SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL AND machine_id IS NOT NULL AND ts IS NOT NULL
),
s AS (SELECT model, process, line, machine_id, code, glass_id, ts, avg(qty) AS v FROM h GROUP BY ALL)
SELECT model AS MODEL, process AS PROCESS, line AS LINE, machine_id AS MACHINE_ID, code AS CODE,
       CAST(ts AS DATE) AS DAY, count(v) AS SAMPLES, avg(v) AS DAILY_DPU
FROM s GROUP BY model, process, line, machine_id, code, CAST(ts AS DATE)
HAVING count(v) >= 30
