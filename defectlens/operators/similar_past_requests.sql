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
pts AS (
  SELECT r.request_id, least(greatest(floor((p.def_pnt_y + 750) / 250), 0), 5) * 6 + least(greatest(floor((p.def_pnt_x + 900) / 300), 0), 5) AS zone
  FROM fg JOIN r USING (request_id) JOIN defect_points p ON p.glass_id = fg.glass_id AND p.code = r.code
  WHERE p.def_pnt_x IS NOT NULL AND p.def_pnt_y IS NOT NULL
),
z AS (SELECT request_id, zone, count(*) AS c FROM pts GROUP BY ALL),
size AS (SELECT request_id, sum(c * c) AS s FROM z GROUP BY ALL),
pairs AS (
  SELECT a.request_id AS now, b.request_id AS past, round(sum(a.c * b.c) / sqrt(any_value(sa.s * sb.s)), 9) AS sim
  FROM z a JOIN z b USING (zone) JOIN size sa ON sa.request_id = a.request_id JOIN size sb ON sb.request_id = b.request_id
  JOIN drill_requests ra ON ra.request_id = a.request_id JOIN drill_requests rb ON rb.request_id = b.request_id
  WHERE (rb.requested_at, rb.request_id) < (ra.requested_at, ra.request_id) GROUP BY ALL HAVING sim > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY now ORDER BY sim DESC, past) AS rank FROM pairs)
SELECT now AS REQUEST_ID, rank AS RANK, past AS PAST_REQUEST_ID, sim AS SIMILARITY, remark AS PAST_REMARK
FROM ranked JOIN drill_requests ON request_id = past WHERE rank <= 5
