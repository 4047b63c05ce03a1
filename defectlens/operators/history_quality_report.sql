-- Rows, missing values, distinct values and empty texts of every history column.
SELECT * FROM (
  SELECT 'glass_id', count(*), count(*) - count(glass_id), count(DISTINCT glass_id), count(*) FILTER (WHERE glass_id = '') FROM glass_history
  UNION ALL
  SELECT 'model', count(*), count(*) - count(model), count(DISTINCT model), count(*) FILTER (WHERE model = '') FROM glass_history
  UNION ALL
  SELECT 'ts', count(*), count(*) - count(ts), count(DISTINCT ts), 0 FROM glass_history
  UNION ALL
  SELECT 'process', count(*), count(*) - count(process), count(DISTINCT process), count(*) FILTER (WHERE process = '') FROM glass_history
  UNION ALL
  SELECT 'line', count(*), count(*) - count(line), count(DISTINCT line), count(*) FILTER (WHERE line = '') FROM glass_history
  UNION ALL
  SELECT 'machine', count(*), count(*) - count(machine), count(DISTINCT machine), count(*) FILTER (WHERE machine = '') FROM glass_history
  UNION ALL
  SELECT 'machine_no', count(*), count(*) - count(machine_no), count(DISTINCT machine_no), count(*) FILTER (WHERE machine_no = '') FROM glass_history
  UNION ALL
  SELECT 'machine_id', count(*), count(*) - count(machine_id), count(DISTINCT machine_id), count(*) FILTER (WHERE machine_id = '') FROM glass_history
  UNION ALL
  SELECT 'code', count(*), count(*) - count(code), count(DISTINCT code), count(*) FILTER (WHERE code = '') FROM glass_history
  UNION ALL
  SELECT 'defect_qty' AS COLUMN_NAME, count(*) AS ROWS, count(*) FILTER (WHERE defect_qty IS NULL OR isnan(defect_qty)) AS MISSING,
         count(DISTINCT defect_qty) FILTER (WHERE NOT isnan(defect_qty)) AS DISTINCT_VALUES, 0 AS EMPTY_TEXT FROM glass_history
  UNION ALL
  SELECT 'week_label', count(*), count(*) - count(week_label), count(DISTINCT week_label), count(*) FILTER (WHERE week_label = '') FROM glass_history
  UNION ALL
  SELECT 'loaded_at', count(*), count(*) - count(loaded_at), count(DISTINCT loaded_at), 0 FROM glass_history
) t(COLUMN_NAME, ROWS, MISSING, DISTINCT_VALUES, EMPTY_TEXT)
