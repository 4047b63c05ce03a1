-- VCD and SHP unit of each glass in a photo line (earliest row of each type), with its mean quantity.
WITH h AS (
  SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history
  WHERE process LIKE '%PHT%' AND machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL
),
g AS (
  SELECT glass_id, model, process, line, code,
         (list(machine_no ORDER BY ts NULLS LAST, machine_no NULLS LAST) FILTER (WHERE machine = 'VCD'))[1] AS vcd,
         (list(machine_no ORDER BY ts NULLS LAST, machine_no NULLS LAST) FILTER (WHERE machine = 'SHP'))[1] AS shp,
         avg(qty) AS q
  FROM h GROUP BY ALL
)
SELECT glass_id AS GLASS_ID, model AS MODEL, process AS PROCESS, line AS LINE, code AS CODE,
       vcd AS VCD_NO, shp AS SHP_NO, q AS Q
FROM g WHERE vcd IS NOT NULL AND shp IS NOT NULL
