-- Week-to-week DPU shifts in the upstream weekly summary per factory, product, process and code.
WITH d AS (SELECT DISTINCT * FROM dpu_rollup WHERE window_frame = 'WEEK' AND period IS NOT NULL),
p AS (SELECT factory, product, process_desc, code, period, coalesce(sum(defect_qty), 0.0) AS dq,
             sum(glass_count) AS gc FROM d GROUP BY ALL HAVING sum(glass_count) <> 0),
s AS (SELECT *, dq / gc AS dpu,
             lag(period) OVER (PARTITION BY factory, product, process_desc, code ORDER BY period) AS pp,
             lag(dq / gc) OVER (PARTITION BY factory, product, process_desc, code ORDER BY period) AS pd
      FROM p)
SELECT factory AS FACTORY, product AS PRODUCT, process_desc AS PROCESS_DESC, code AS CODE, period AS CURR_PERIOD,
       pp AS PREV_PERIOD, dpu AS CURR_DPU, pd AS PREV_DPU, dpu - pd AS DELTA_DPU
FROM s WHERE pp IS NOT NULL AND abs(dpu - pd) >= CASE WHEN code LIKE '%PK%' THEN 0.05 ELSE 0.10 END
