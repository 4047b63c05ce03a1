-- Per-glass quantity by cassette slot number per line, model and code over the whole history.
WITH h AS (
  SELECT *, CAST(machine_no AS DOUBLE) AS slot, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
  WHERE machine = 'CST_SLOT' AND line IS NOT NULL AND regexp_full_match(machine_no, '[0-9]+(\.[0-9]+)?')
),
s AS (SELECT model, process, line, code, glass_id, slot, avg(qty) AS q FROM h GROUP BY ALL)
SELECT model AS MODEL, process AS PROCESS, line AS LINE, code AS CODE, slot AS SLOT, count(q) AS GLASSES,
       avg(q) AS DPU
FROM s GROUP BY ALL
