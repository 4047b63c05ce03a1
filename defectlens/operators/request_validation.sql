-- Per drill request: known unit, known window, day count, glasses found and an earlier identical request.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
units AS (SELECT DISTINCT machine_id FROM glass_history),
r AS (
  SELECT q.*, CASE window_label WHEN '01W' THEN 7 WHEN '02W' THEN 14 WHEN '03W' THEN 21 WHEN '04W' THEN 28
                                WHEN '05W' THEN 35 ELSE 7 END AS days,
         q.machine_id IN (SELECT machine_id FROM units) AS known
  FROM drill_requests q
),
fg AS (
  SELECT DISTINCT r.request_id, h.glass_id
  FROM r, a, glass_history h
  WHERE h.model = r.model AND h.process = r.process AND h.code = r.code
    AND h.ts >= a.anchor - to_days(r.days - 1)
    AND CASE WHEN r.known THEN h.machine_id = r.machine_id
             WHEN coalesce(r.line, '') <> '' THEN h.line = r.line ELSE TRUE END
),
n AS (SELECT request_id, count(*) AS g FROM fg GROUP BY ALL),
d AS (SELECT request_id, min(request_id) OVER (PARTITION BY model, process, line, machine_id, code, logic,
                                                 window_label) AS first_id FROM r)
SELECT r.request_id AS REQUEST_ID, r.known AS KNOWN_UNIT,
       coalesce(r.window_label IN ('01W', '02W', '03W', '04W', '05W'), FALSE) AS KNOWN_WINDOW,
       CAST(r.days AS INTEGER) AS DAYS, coalesce(n.g, 0) AS GLASSES,
       CASE WHEN d.first_id < r.request_id THEN d.first_id END AS DUPLICATE_OF
FROM r LEFT JOIN n USING (request_id) JOIN d USING (request_id)
