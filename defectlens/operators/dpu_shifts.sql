-- Week-to-week moves within the kept weekly trend above a per-code threshold.
-- DuckDB over glass_history.
WITH h AS (
  SELECT model, code, glass_id,
         coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history
),
g AS (SELECT model, code, week, glass_id, max(q) AS q FROM h WHERE week IS NOT NULL GROUP BY ALL),
t AS (
  SELECT model, code, week, coalesce(sum(q), 0.0) / count(*) AS dpu
  FROM g GROUP BY ALL HAVING count(*) >= 300
),
r AS (SELECT *, row_number() OVER (PARTITION BY model, code ORDER BY week DESC) AS rn FROM t),
k AS (
  SELECT model, code, week, dpu,
         lag(week) OVER (PARTITION BY model, code ORDER BY week) AS pw,
         lag(dpu) OVER (PARTITION BY model, code ORDER BY week) AS pd
  FROM r WHERE rn <= 5
)
SELECT model || '_' || code || '_' || week || '_VS_' || pw AS ANALYSIS_NO, model AS MODEL, code AS CODE,
       week AS CURR_WINDOW, pw AS PREV_WINDOW, dpu AS CURR_DPU, pd AS PREV_DPU, dpu - pd AS DELTA_DPU,
       abs(dpu - pd) AS ABS_DELTA
FROM k
WHERE pw IS NOT NULL AND abs(dpu - pd) >= CASE WHEN code LIKE '%PK%' THEN 0.05 ELSE 0.10 END
