-- Each line's contribution to each weekly DPU shift, before and after.
WITH h AS (
  SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS week,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty
  FROM glass_history
),
g AS (SELECT model, code, week, glass_id, max(qty) AS q FROM h WHERE week IS NOT NULL GROUP BY ALL),
t AS (SELECT model, code, week, coalesce(sum(q), 0.0) / count(*) AS dpu, count(*) AS tg
      FROM g GROUP BY ALL HAVING count(*) >= 300),
r AS (SELECT *, row_number() OVER (PARTITION BY model, code ORDER BY week DESC) AS rn FROM t),
k AS (SELECT model, code, week, dpu, lag(week) OVER (PARTITION BY model, code ORDER BY week) AS pw,
             lag(dpu) OVER (PARTITION BY model, code ORDER BY week) AS pd FROM r WHERE rn <= 5),
sh AS (SELECT model, code, week AS cw, pw, model || '_' || code || '_' || week || '_VS_' || pw AS an FROM k
       WHERE pw IS NOT NULL AND abs(dpu - pd) >= CASE WHEN code LIKE '%PK%' THEN 0.05 ELSE 0.10 END),
tot AS (SELECT model, code, week, count(DISTINCT glass_id) AS total FROM h WHERE week IS NOT NULL GROUP BY ALL),
lg AS (SELECT model, code, process, line, week, glass_id, max(qty) AS g FROM h
       WHERE line IS NOT NULL AND week IS NOT NULL GROUP BY ALL),
ln AS (SELECT model, code, process, line, week, coalesce(sum(g), 0.0) AS d, count(*) AS n FROM lg GROUP BY ALL),
pairs AS (
  SELECT DISTINCT sh.an, sh.model, sh.code, sh.cw, sh.pw, ln.process, ln.line
  FROM sh JOIN ln ON ln.model = sh.model AND ln.code = sh.code AND ln.week IN (sh.cw, sh.pw)
),
x AS (
  SELECT p.*, coalesce(lp.d, 0.0) AS dp, coalesce(lp.n, 0) AS np, coalesce(lc.d, 0.0) AS dc, coalesce(lc.n, 0) AS nc,
         tp.total AS tp, tc.total AS tc
  FROM pairs p
  LEFT JOIN ln lp ON lp.model = p.model AND lp.code = p.code AND lp.process = p.process AND lp.line = p.line AND lp.week = p.pw
  LEFT JOIN ln lc ON lc.model = p.model AND lc.code = p.code AND lc.process = p.process AND lc.line = p.line AND lc.week = p.cw
  JOIN tot tp ON tp.model = p.model AND tp.code = p.code AND tp.week = p.pw
  JOIN tot tc ON tc.model = p.model AND tc.code = p.code AND tc.week = p.cw
),
y AS (
  SELECT *, CASE WHEN np > 0 THEN dp / np ELSE 0.0 END AS dpu_p, CASE WHEN nc > 0 THEN dc / nc ELSE 0.0 END AS dpu_c
  FROM x
)
SELECT an AS ANALYSIS_NO, model AS MODEL, code AS CODE, process AS PROCESS, line AS LINE,
       dp AS LINE_DEFECT_PREV, CAST(np AS BIGINT) AS LINE_GLASS_PREV, dc AS LINE_DEFECT_CURR,
       CAST(nc AS BIGINT) AS LINE_GLASS_CURR, dpu_p AS DPU_PREV, dpu_c AS DPU_CURR,
       dpu_p * (np / tp) AS CONTRI_PREV, dpu_c * (nc / tc) AS CONTRI_CURR,
       dpu_c * (nc / tc) - dpu_p * (np / tp) AS DELTA_CONTRI
FROM y
