-- Defects per glass per line, code, ISO week and work shift.
WITH h AS (
  SELECT process, line, code, glass_id, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN hour(ts) BETWEEN 6 AND 13 THEN '06-14' WHEN hour(ts) BETWEEN 14 AND 21 THEN '14-22' ELSE '22-06' END AS shift,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history WHERE ts IS NOT NULL AND line IS NOT NULL
),
g AS (SELECT process, line, code, week, shift, glass_id, max(q) AS g FROM h GROUP BY ALL)
SELECT process AS PROCESS, line AS LINE, code AS CODE, week AS WEEK, shift AS SHIFT, coalesce(sum(g), 0) AS DEFECTS,
       count(DISTINCT glass_id) AS GLASSES,
       coalesce(sum(g), 0) / count(DISTINCT glass_id) AS DPU
FROM g GROUP BY ALL
