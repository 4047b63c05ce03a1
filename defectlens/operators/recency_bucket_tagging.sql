-- Smallest recency bucket d with anchor - d days <= ts <= anchor, else OUT_OF_RANGE.
WITH a AS (SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS anchor FROM glass_history)
SELECT h.*,
       CASE WHEN h.ts > a.anchor OR h.ts IS NULL THEN 'OUT_OF_RANGE'
            WHEN h.ts >= a.anchor - INTERVAL 7 DAY THEN '01W'
            WHEN h.ts >= a.anchor - INTERVAL 14 DAY THEN '02W'
            WHEN h.ts >= a.anchor - INTERVAL 21 DAY THEN '03W'
            WHEN h.ts >= a.anchor - INTERVAL 28 DAY THEN '04W'
            WHEN h.ts >= a.anchor - INTERVAL 35 DAY THEN '05W'
            ELSE 'OUT_OF_RANGE' END AS RECENCY
FROM glass_history h, a
