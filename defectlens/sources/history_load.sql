-- Upload rows that pass validation, trimmed and typed.
WITH u AS (
  SELECT upload_row_id, file_name, row_no, uploaded_at, trim(glass_id) AS g, upper(trim(model)) AS model,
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
)
SELECT upload_row_id AS UPLOAD_ROW_ID, nullif(trim(file_name), '') AS FILE_NAME, row_no AS ROW_NO,
       uploaded_at AS UPLOADED_AT, g AS GLASS_ID, nullif(model, '') AS MODEL, ts AS "TIMESTAMP",
       process AS PROCESS, nullif(line, '') AS LINE, nullif(machine, '') AS MACHINE,
       nullif(machine_no, '') AS MACHINE_NO, machine_id AS MACHINE_ID, code AS CODE, q AS DEFECT_QTY
FROM p
WHERE g <> '' AND length(g) <= 32 AND ts IS NOT NULL AND (qt = '' OR q >= 0)
  AND process <> '' AND machine_id <> '' AND code <> ''
