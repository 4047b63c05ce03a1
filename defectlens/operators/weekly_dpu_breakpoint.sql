-- The split of each weekly DPU series (weeks with at least 300 glasses) into two segments of at
-- least two weeks that minimises the summed squared deviation from the segment means.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
),
g AS (SELECT model, code, week, glass_id, max(qty) AS q FROM h WHERE week IS NOT NULL GROUP BY ALL),
t AS (SELECT model, code, week, coalesce(sum(q), 0.0) / count(*) AS dpu FROM g GROUP BY ALL HAVING count(*) >= 300),
s AS (SELECT *, row_number() OVER (PARTITION BY model, code ORDER BY week) AS i,
             count(*) OVER (PARTITION BY model, code) AS w FROM t),
splits AS (
  SELECT a.model, a.code, a.w, a.i AS k, a.week AS break_week,
         (SELECT avg(dpu) FROM s b WHERE b.model = a.model AND b.code = a.code AND b.i < a.i) AS m1,
         (SELECT avg(dpu) FROM s b WHERE b.model = a.model AND b.code = a.code AND b.i >= a.i) AS m2
  FROM s a WHERE a.w >= 4 AND a.i >= 3 AND a.i <= a.w - 1
),
sse AS (
  SELECT sp.*, (SELECT sum(CASE WHEN b.i < sp.k THEN (b.dpu - sp.m1) ^ 2 ELSE (b.dpu - sp.m2) ^ 2 END)
                FROM s b WHERE b.model = sp.model AND b.code = sp.code) AS e
  FROM splits sp
),
best AS (SELECT *, row_number() OVER (PARTITION BY model, code ORDER BY e, k) AS rn FROM sse)
SELECT model AS MODEL, code AS CODE, w AS WEEKS, break_week AS BREAK_WEEK, m1 AS MEAN_BEFORE, m2 AS MEAN_AFTER
FROM best WHERE rn = 1
