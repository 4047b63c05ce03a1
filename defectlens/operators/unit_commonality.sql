-- Per trailing window, model, code, process, machine type and unit: the unit's share of the
-- defective glasses against its share of all inspected glasses.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days)),
h AS (
  SELECT w.label AS win, g.model, g.code, g.process, g.machine, g.machine_id, g.glass_id,
         CASE WHEN isnan(g.defect_qty) THEN NULL ELSE g.defect_qty END AS q
  FROM glass_history g, a, w
  WHERE g.ts >= a.anchor - to_days(w.days - 1) AND g.machine <> 'CST_SLOT'
    AND g.machine_id IS NOT NULL AND g.glass_id <> 'GL000000000000'
),
st AS (SELECT win, model, code, glass_id, max(q) AS gq FROM h GROUP BY ALL HAVING max(q) IS NOT NULL),
seen AS (SELECT DISTINCT h.win, h.model, h.code, h.process, h.machine, h.machine_id, h.glass_id, st.gq
         FROM h JOIN st USING (win, model, code, glass_id)),
u AS (SELECT win, model, code, process, machine, machine_id, count(*) AS n, count(*) FILTER (WHERE gq > 0) AS d
      FROM seen GROUP BY ALL),
t AS (SELECT win, model, code, process, machine, count(*) AS tn, count(*) FILTER (WHERE gq > 0) AS td
      FROM (SELECT DISTINCT win, model, code, process, machine, glass_id, gq FROM seen) GROUP BY ALL)
SELECT u.win AS "WINDOW", u.model AS MODEL, u.code AS CODE, u.process AS PROCESS, u.machine AS MACHINE,
       u.machine_id AS MACHINE_ID,
       n AS GLASSES, d AS DEFECTIVE, tn AS TOTAL_GLASSES, td AS TOTAL_DEFECTIVE, n / tn AS GLASS_SHARE,
       CASE WHEN td > 0 THEN d / td END AS DEFECT_SHARE, CASE WHEN td > 0 THEN (d / td) / (n / tn) END AS LIFT
FROM u JOIN t ON u.win = t.win AND u.model = t.model AND u.code = t.code AND u.process = t.process
  AND u.machine = t.machine
