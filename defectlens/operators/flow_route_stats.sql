-- DPU per photo-to-oven route and week, and its change from the route's previous observed week.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
  WHERE code IN ('PLN1-SM', 'PLN2-SM') AND process IN ('PLN1PHT', 'PLN1OVN', 'PLN2PHT', 'PLN2OVN')
),
wk AS (SELECT DISTINCT week FROM h WHERE week IS NOT NULL ORDER BY week DESC LIMIT 4),
g AS (
  SELECT model, code, process, line, week, glass_id, coalesce(sum(qty), 0.0) AS q, substr(process, 1, 4) AS flow
  FROM h WHERE week IN (SELECT week FROM wk) AND line IS NOT NULL GROUP BY ALL
),
pht AS (SELECT * FROM g WHERE process IN ('PLN1PHT', 'PLN2PHT')),
ovn AS (SELECT * FROM g WHERE process IN ('PLN1OVN', 'PLN2OVN')),
r AS (
  SELECT p.flow, p.model, p.code, p.week, p.glass_id, p.line AS pht, coalesce(o.line, 'Unknown') AS ovn, p.q
  FROM pht p LEFT JOIN ovn o ON o.flow = p.flow AND o.glass_id = p.glass_id
),
s AS (
  SELECT flow, model, code, pht, ovn, week, sum(q) AS td, count(DISTINCT glass_id) AS gc,
         sum(q) / count(DISTINCT glass_id) AS dpu
  FROM r GROUP BY ALL
)
SELECT flow AS FLOW_GROUP, model AS MODEL, code AS CODE, pht AS PHT, ovn AS OVN, week AS "WINDOW",
       td AS TOTAL_DEFECT, gc AS GLASS_COUNT, dpu AS DPU,
       coalesce(dpu - lag(dpu) OVER (PARTITION BY flow, model, code, pht, ovn ORDER BY week), 0.0) AS DELTA
FROM s
