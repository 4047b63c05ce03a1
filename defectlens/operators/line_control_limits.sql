-- Daily DPU per line and code against u-chart limits from the 28 days before.
WITH h AS (
  SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history
  WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL AND ts IS NOT NULL
),
g AS (SELECT model, process, line, code, CAST(ts AS DATE) AS day, glass_id, avg(qty) AS q FROM h
      GROUP BY model, process, line, code, CAST(ts AS DATE), glass_id HAVING avg(qty) IS NOT NULL),
d AS (SELECT model, process, line, code, day, sum(q) AS defects, count(*) AS glasses,
             date_diff('day', DATE '1970-01-01', day) AS dn FROM g GROUP BY model, process, line, code, day),
b AS (
  SELECT *, sum(defects) OVER w AS bd, sum(glasses) OVER w AS bg FROM d
  WINDOW w AS (PARTITION BY model, process, line, code ORDER BY dn RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
c AS (SELECT *, defects / glasses AS dpu, CASE WHEN bg > 0 THEN bd / bg END AS centre FROM b)
SELECT model AS MODEL, process AS PROCESS, line AS LINE, code AS CODE, day AS DAY, glasses AS GLASSES, dpu AS DPU,
       centre AS CENTER, centre + 3 * sqrt(centre / glasses) AS UCL,
       greatest(centre - 3 * sqrt(centre / glasses), 0.0) AS LCL,
       CASE WHEN dpu > centre + 3 * sqrt(centre / glasses) THEN 'HIGH'
            WHEN dpu < greatest(centre - 3 * sqrt(centre / glasses), 0.0) THEN 'LOW' END AS OUT
FROM c
