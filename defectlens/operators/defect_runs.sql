-- Unbroken runs of at least eight defective glasses on a unit.
WITH s AS (
  SELECT machine_id, code, ts, glass_id, max(CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END) AS q
  FROM glass_history WHERE ts IS NOT NULL AND machine IS DISTINCT FROM 'CST_SLOT' GROUP BY ALL
),
o AS (
  SELECT *, count(*) FILTER (WHERE q <= 0) OVER (PARTITION BY machine_id, code ORDER BY ts, glass_id ROWS UNBOUNDED PRECEDING) AS run,
         row_number() OVER (PARTITION BY machine_id, code ORDER BY ts DESC, glass_id DESC) AS from_end
  FROM s WHERE q IS NOT NULL
)
SELECT machine_id AS MACHINE_ID, code AS CODE, min(ts) AS START_TS, arg_min(glass_id, (ts, glass_id)) AS START_GLASS,
       max(ts) AS END_TS, arg_max(glass_id, (ts, glass_id)) AS END_GLASS, count(*) AS SAMPLES, sum(q) AS DEFECTS,
       min(from_end) = 1 AS ONGOING
FROM o WHERE q > 0 GROUP BY machine_id, code, run HAVING count(*) >= 8
