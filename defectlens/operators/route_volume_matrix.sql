-- Distinct glasses per photo line, oven line and ISO week of the photo pass, per flow.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week FROM glass_history WHERE line IS NOT NULL
),
pht AS (SELECT DISTINCT substr(process, 1, 4) AS flow, glass_id, line, week FROM h
        WHERE process IN ('PLN1PHT', 'PLN2PHT') AND week IS NOT NULL),
ovn AS (SELECT DISTINCT substr(process, 1, 4) AS flow, glass_id, line FROM h
        WHERE process IN ('PLN1OVN', 'PLN2OVN') AND week IS NOT NULL)
SELECT p.flow AS FLOW_GROUP, p.week AS WEEK, p.line AS PHT, coalesce(o.line, 'Unknown') AS OVN,
       count(DISTINCT p.glass_id) AS GLASSES
FROM pht p LEFT JOIN ovn o ON o.flow = p.flow AND o.glass_id = p.glass_id
GROUP BY ALL
