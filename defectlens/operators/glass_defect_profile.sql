-- One defect summary row per glass over all its inspected codes.
WITH h AS (SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history),
gc AS (SELECT glass_id, code, max(qty) AS q FROM h GROUP BY ALL),
g AS (SELECT glass_id, count(*) FILTER (WHERE q > 0) AS defective, coalesce(sum(q), 0.0) AS total,
             first(code ORDER BY q DESC, code) FILTER (WHERE q > 0) AS worst, count(*) AS inspected
      FROM gc GROUP BY ALL),
t AS (SELECT glass_id, min(model) AS model, min(ts) AS first_ts, max(ts) AS last_ts FROM h GROUP BY ALL)
SELECT glass_id AS GLASS_ID, model AS MODEL, inspected AS CODES_INSPECTED, defective AS CODES_DEFECTIVE,
       total AS TOTAL_DEFECTS, worst AS WORST_CODE, first_ts AS FIRST_TS, last_ts AS LAST_TS
FROM g JOIN t USING (glass_id)
