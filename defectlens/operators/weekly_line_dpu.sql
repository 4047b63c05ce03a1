-- Per-glass maximum quantity summed per line, model, code and ISO week, over distinct glasses.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
),
g AS (SELECT model, code, process, line, week, glass_id, max(qty) AS g FROM h
      WHERE week IS NOT NULL AND line IS NOT NULL GROUP BY ALL)
SELECT model AS MODEL, code AS CODE, process AS PROCESS, line AS LINE, week AS WEEK,
       coalesce(sum(g), 0.0) AS LINE_DEFECT, count(*) AS LINE_GLASS, coalesce(sum(g), 0.0) / count(*) AS DPU
FROM g GROUP BY ALL
