-- Glass and code pairs whose history quantity and number of mapped points disagree.
WITH hp AS (SELECT glass_id, code, max(CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END) AS hq
            FROM glass_history GROUP BY ALL),
mp AS (SELECT glass_id, code, count(DISTINCT point_id) AS n FROM defect_points GROUP BY ALL),
j AS (SELECT coalesce(hp.glass_id, mp.glass_id) AS glass_id, coalesce(hp.code, mp.code) AS code,
             hp.glass_id IS NOT NULL AS has_h, hp.hq, coalesce(mp.n, 0) AS n
      FROM hp FULL OUTER JOIN mp ON hp.glass_id = mp.glass_id AND hp.code = mp.code),
s AS (SELECT *, CASE WHEN NOT has_h THEN 'MAP_ONLY'
                     WHEN hq > 0 AND n = 0 THEN 'HISTORY_ONLY'
                     WHEN n <> coalesce(hq, 0) THEN 'MISMATCH' END AS status FROM j)
SELECT glass_id AS GLASS_ID, code AS CODE, hq AS HIST_QTY, n AS MAP_POINTS, status AS STATUS
FROM s WHERE status IS NOT NULL
