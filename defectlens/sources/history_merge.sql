-- Glass history with validated uploads upserted by row key (glass, process, unit, code, time).
WITH u AS (
  SELECT upload_row_id, uploaded_at, trim(glass_id) AS g, upper(trim(model)) AS model,
         trim(process) AS process, trim(line) AS line, trim(machine) AS machine, trim(machine_no) AS machine_no,
         trim(machine_id) AS machine_id, upper(trim(code)) AS code, trim(ts_text) AS tt, trim(def_qty_text) AS qt
  FROM history_upload
),
p AS (
  SELECT *,
         CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(tt, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(tt, '%Y/%m/%d %H:%M')
              WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%S') END AS ts,
         CASE WHEN qt <> '' THEN TRY_CAST(qt AS DOUBLE) END AS q
  FROM u
),
ok AS (
  SELECT * FROM p WHERE g <> '' AND length(g) <= 32 AND ts IS NOT NULL AND (qt = '' OR q >= 0)
    AND process <> '' AND machine_id <> '' AND code <> ''
),
uw AS (
  SELECT g AS glass_id, nullif(model, '') AS model, ts, process, nullif(line, '') AS line,
         nullif(machine, '') AS machine, nullif(machine_no, '') AS machine_no, machine_id, code, q AS defect_qty,
         CAST(NULL AS VARCHAR) AS week_label, uploaded_at AS loaded_at,
         row_number() OVER (PARTITION BY g, process, machine_id, code, ts
                            ORDER BY uploaded_at DESC, upload_row_id DESC) AS rn
  FROM ok
),
hw AS (
  SELECT glass_id, model, ts, process, line, machine, machine_no, machine_id, code,
         CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS defect_qty, week_label, loaded_at,
         row_number() OVER (PARTITION BY glass_id, process, machine_id, code, ts
                            ORDER BY loaded_at DESC, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END
                                     DESC NULLS LAST, line NULLS FIRST, machine NULLS FIRST,
                                     machine_no NULLS FIRST, week_label NULLS FIRST, model NULLS FIRST) AS rn
  FROM glass_history WHERE ts IS NOT NULL
),
keys AS (SELECT DISTINCT glass_id, process, machine_id, code, ts FROM uw)
SELECT glass_id AS GLASS_ID, model AS MODEL, ts AS "TIMESTAMP", process AS PROCESS, line AS LINE, machine AS MACHINE,
       machine_no AS MACHINE_NO, machine_id AS MACHINE_ID, code AS CODE, defect_qty AS DEFECT_QTY,
       week_label AS WEEK_LABEL, loaded_at AS LOADED_AT
FROM uw WHERE rn = 1
UNION ALL
SELECT glass_id, model, ts, process, line, machine, machine_no, machine_id, code, defect_qty, week_label, loaded_at
FROM hw WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.glass_id = hw.glass_id AND k.process = hw.process AND k.machine_id = hw.machine_id
    AND k.code = hw.code AND k.ts = hw.ts)
