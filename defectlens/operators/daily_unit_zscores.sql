-- Every qualifying day of a unit scored against that unit's qualifying days.
WITH h AS (
  SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL AND machine_id IS NOT NULL AND ts IS NOT NULL
),
s AS (SELECT model, process, line, machine_id, code, glass_id, ts, avg(qty) AS v FROM h GROUP BY ALL),
d AS (
  SELECT model, process, line, machine_id, code, CAST(ts AS DATE) AS day, count(v) AS samples, avg(v) AS dpu
  FROM s GROUP BY model, process, line, machine_id, code, CAST(ts AS DATE) HAVING count(v) >= 30
),
u AS (
  SELECT model, process, line, machine_id, code, avg(dpu) AS um, stddev_samp(dpu) AS us
  FROM d GROUP BY ALL HAVING count(*) >= 3 AND max(dpu) > min(dpu)
)
SELECT d.model AS MODEL, d.process AS PROCESS, d.line AS LINE, d.machine_id AS MACHINE_ID, d.code AS CODE,
       d.day AS DAY, d.samples AS SAMPLES, d.dpu AS DAILY_DPU, u.um AS UNIT_MEAN, u.us AS UNIT_STD,
       (d.dpu - u.um) / u.us AS Z
FROM d JOIN u USING (model, process, line, machine_id, code)
