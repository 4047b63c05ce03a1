-- Recency buckets with the trailing windows' bounds: ts >= anchor - (d - 1) days, no upper bound.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history)
SELECT h.*,
       CASE WHEN h.ts >= a.anchor - INTERVAL 6 DAY THEN '01W'
            WHEN h.ts >= a.anchor - INTERVAL 13 DAY THEN '02W'
            WHEN h.ts >= a.anchor - INTERVAL 20 DAY THEN '03W'
            WHEN h.ts >= a.anchor - INTERVAL 27 DAY THEN '04W'
            WHEN h.ts >= a.anchor - INTERVAL 34 DAY THEN '05W'
            ELSE 'OUT_OF_RANGE' END AS RECENCY
FROM glass_history h, a
