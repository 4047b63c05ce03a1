-- Summary rows that are repeated, malformed or arithmetically inconsistent, one row per issue.
WITH d AS (SELECT *, count(*) AS COPIES FROM dpu_rollup GROUP BY ALL),
i AS (
  SELECT d.*, 'DUPLICATE' AS ISSUE FROM d WHERE COPIES > 1
  UNION ALL SELECT d.*, 'NULL_PERIOD' FROM d WHERE period IS NULL
  UNION ALL SELECT d.*, 'BAD_PERIOD' FROM d WHERE period IS NOT NULL AND NOT CASE window_frame
      WHEN 'DATE' THEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL
      WHEN 'WEEK' THEN regexp_full_match(period, '[0-9]{2}-[0-9]{2}W')
      WHEN 'MONTH' THEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}')
      ELSE FALSE END
  UNION ALL SELECT d.*, 'ZERO_GLASS' FROM d WHERE glass_count = 0 AND dpu IS NOT NULL
  UNION ALL SELECT d.*, 'DPU_MISMATCH' FROM d
      WHERE glass_count > 0 AND defect_qty IS NOT NULL AND dpu IS NOT NULL AND abs(dpu - defect_qty / glass_count) > 1e-9
  UNION ALL SELECT d.*, 'MISSING_DPU' FROM d WHERE glass_count > 0 AND defect_qty IS NOT NULL AND dpu IS NULL
)
SELECT * FROM i
