-- Mean route DPU and weekly change per photo line and per oven line over the
-- four latest weeks, with routes from a PHT row to every OVN row of the same
-- flow and glass. DuckDB over glass_history.
WITH h AS (
  SELECT glass_id, model, code, process, line,
         coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history
  WHERE code IN ('PLN1-SM', 'PLN2-SM') AND process IN ('PLN1PHT', 'PLN1OVN', 'PLN2PHT', 'PLN2OVN')
),
wk AS (SELECT DISTINCT week FROM h WHERE week IS NOT NULL ORDER BY week DESC LIMIT 4),
g AS (
  SELECT CASE WHEN process LIKE 'PLN1%' THEN 'PLN1' ELSE 'PLN2' END AS flow,
         CASE WHEN process LIKE '%PHT' THEN 'PHT' ELSE 'OVN' END AS side,
         model, code, line, week, glass_id, coalesce(sum(q), 0.0) AS qty
  FROM h WHERE week IN (SELECT week FROM wk) AND line IS NOT NULL
  GROUP BY ALL
),
routes AS (
  SELECT p.flow, p.model, p.code, p.week, p.glass_id, p.line AS pht, coalesce(o.line, 'Unknown') AS ovn, p.qty
  FROM (SELECT * FROM g WHERE side = 'PHT') p
  LEFT JOIN (SELECT * FROM g WHERE side = 'OVN') o ON p.flow = o.flow AND p.glass_id = o.glass_id
),
stats AS (
  SELECT flow, model, code, pht, ovn, week, sum(qty) / count(DISTINCT glass_id) AS dpu
  FROM routes GROUP BY ALL
),
d AS (
  SELECT *, coalesce(dpu - lag(dpu) OVER (PARTITION BY flow, model, code, pht, ovn ORDER BY week), 0.0) AS delta
  FROM stats
)
SELECT flow AS FLOW_GROUP, model AS MODEL, code AS CODE, week AS "WINDOW", 'PHT' AS EQP_TYPE, pht AS EQP_ID,
       avg(dpu) AS DPU, avg(delta) AS DELTA
FROM d GROUP BY ALL
UNION ALL
SELECT flow, model, code, week, 'OVN', ovn, avg(dpu), avg(delta) FROM d GROUP BY ALL
