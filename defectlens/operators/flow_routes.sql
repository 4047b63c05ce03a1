-- Photo-to-oven route rows of each glass within the two planarization flows, latest four weeks.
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
ovn AS (SELECT * FROM g WHERE process IN ('PLN1OVN', 'PLN2OVN'))
SELECT p.flow AS FLOW_GROUP, p.model AS MODEL, p.code AS CODE, p.week AS "WINDOW", p.glass_id AS GLASS_ID,
       p.line AS PHT, coalesce(o.line, 'Unknown') AS OVN, p.q AS QTY
FROM pht p LEFT JOIN ovn o ON o.flow = p.flow AND o.glass_id = p.glass_id
