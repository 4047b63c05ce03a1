-- Distinct glasses behind each drill request: model, process and code inside its trailing window,
-- on its unit when that unit occurs in the history, else on its line when one is given.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
units AS (SELECT DISTINCT machine_id FROM glass_history),
r AS (
  SELECT q.*, CASE window_label WHEN '01W' THEN 7 WHEN '02W' THEN 14 WHEN '03W' THEN 21 WHEN '04W' THEN 28
                                WHEN '05W' THEN 35 ELSE 7 END AS days,
         q.machine_id IN (SELECT machine_id FROM units) AS known
  FROM drill_requests q
)
SELECT DISTINCT r.request_id AS REQUEST_ID, h.glass_id AS GLASS_ID
FROM r, a, glass_history h
WHERE h.model = r.model AND h.process = r.process AND h.code = r.code
  AND h.ts >= a.anchor - to_days(r.days - 1)
  AND CASE WHEN r.known THEN h.machine_id = r.machine_id
           WHEN coalesce(r.line, '') <> '' THEN h.line = r.line
           ELSE TRUE END
