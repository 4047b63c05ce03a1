-- Pareto of defect codes per model and ISO week with cumulative share of DPU.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
),
g AS (SELECT model, code, week, glass_id, max(qty) AS q FROM h WHERE week IS NOT NULL GROUP BY ALL),
t AS (SELECT model, code, week, coalesce(sum(q), 0.0) AS td, count(*) AS tg, coalesce(sum(q), 0.0) / count(*) AS dpu
      FROM g GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY model, week ORDER BY dpu DESC, code) AS rk,
         sum(dpu) OVER (PARTITION BY model, week ORDER BY dpu DESC, code ROWS UNBOUNDED PRECEDING) AS cum,
         sum(dpu) OVER (PARTITION BY model, week) AS total
  FROM t
)
SELECT model AS MODEL, week AS WEEK, code AS CODE, td AS TOTAL_DEFECT, tg AS TOTAL_GLASS, dpu AS DPU,
       CAST(rk AS INTEGER) AS RANK, CASE WHEN total = 0 THEN NULL ELSE cum / total END AS CUM_SHARE
FROM r
