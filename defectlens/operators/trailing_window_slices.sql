-- One row per trailing window (7 to 35 days ending at the latest day) and history row in it.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history),
w AS (SELECT * FROM (VALUES ('01W', 7), ('02W', 14), ('03W', 21), ('04W', 28), ('05W', 35)) t(label, days))
SELECT w.label AS "WINDOW", h.*
FROM glass_history h, a, w
WHERE h.ts >= a.anchor - to_days(w.days - 1)
