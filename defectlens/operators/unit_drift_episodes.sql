-- Days in which a unit's excess over its process piles up, summed day by day.
WITH RECURSIVE s AS (
  SELECT process, machine_id, code, ts, glass_id, max(CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END) AS q
  FROM glass_history WHERE ts IS NOT NULL AND machine IS DISTINCT FROM 'CST_SLOT' GROUP BY ALL
),
p AS (SELECT process, code, ts::DATE AS day, avg(q) AS mean FROM s WHERE q IS NOT NULL GROUP BY ALL),
d AS (
  SELECT s.process, machine_id, s.code, day, round(avg(q) - any_value(p.mean), 9) AS x,
         row_number() OVER (PARTITION BY s.process, machine_id, s.code ORDER BY day) AS no
  FROM s JOIN p ON s.process = p.process AND s.code = p.code AND s.ts::DATE = p.day WHERE q IS NOT NULL GROUP BY s.process, machine_id, s.code, day
),
n AS (
  SELECT process, machine_id, code, avg(x) AS m, stddev_samp(x) AS s FROM d WHERE no <= 28
  GROUP BY ALL HAVING count(*) = 28 AND max(x) > min(x)
),
c AS (
  SELECT process, machine_id, code, 28 AS no, NULL::DATE AS day, 0.0::DOUBLE AS total FROM n
  UNION ALL
  SELECT c.process, c.machine_id, c.code, d.no, d.day, greatest(round(c.total + (d.x - n.m) / n.s - 0.5, 9), 0.0)
  FROM c JOIN d ON d.process = c.process AND d.machine_id = c.machine_id AND d.code = c.code AND d.no = c.no + 1
         JOIN n ON n.process = c.process AND n.machine_id = c.machine_id AND n.code = c.code
),
e AS (SELECT *, count(*) FILTER (WHERE total = 0) OVER (PARTITION BY process, machine_id, code ORDER BY no) AS episode FROM c)
SELECT process AS PROCESS, machine_id AS MACHINE_ID, code AS CODE, min(day) AS START_DAY, min(day) FILTER (WHERE total > 8) AS ALARM_DAY,
       arg_max(day, (total, -no)) AS PEAK_DAY, max(total) AS PEAK
FROM e WHERE total > 0 GROUP BY process, machine_id, code, episode HAVING max(total) > 8
