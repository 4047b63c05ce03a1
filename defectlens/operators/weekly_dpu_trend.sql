-- Weekly defects per glass per model and code: weeks with at least 300 glasses,
-- then the five latest of them. DuckDB over glass_history.
WITH h AS (
  SELECT model, code, glass_id,
         coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history
),
g AS (SELECT model, code, week, glass_id, max(q) AS q FROM h WHERE week IS NOT NULL GROUP BY ALL),
t AS (
  SELECT model, code, week, coalesce(sum(q), 0.0) AS total_defect, count(*) AS total_glass
  FROM g GROUP BY ALL HAVING count(*) >= 300
),
r AS (SELECT *, row_number() OVER (PARTITION BY model, code ORDER BY week DESC) AS rn FROM t)
SELECT model AS MODEL, code AS CODE, week AS "WINDOW", total_defect AS TOTAL_DEFECT,
       CAST(total_glass AS BIGINT) AS TOTAL_GLASS, total_defect / total_glass AS DPU
FROM r WHERE rn <= 5
