-- Per-glass quantity of each registered unit, before and since its current status began.
WITH t AS (SELECT machine_id, glass_id, min(ts) AS t0 FROM glass_history WHERE ts IS NOT NULL GROUP BY ALL),
h AS (
  SELECT g.machine_id, g.code, g.glass_id, e.status, e.status_since, t.t0,
         avg(CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END) AS q
  FROM glass_history g JOIN equipment e ON e.machine_id = g.machine_id
  JOIN t ON t.machine_id = g.machine_id AND t.glass_id = g.glass_id
  WHERE g.ts IS NOT NULL GROUP BY ALL
)
SELECT machine_id AS MACHINE_ID, status AS STATUS, code AS CODE,
       CASE WHEN t0 < status_since THEN 'BEFORE' ELSE 'SINCE' END AS PERIOD, count(q) AS GLASSES, avg(q) AS DPU
FROM h GROUP BY ALL
