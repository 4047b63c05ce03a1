-- Mean, max and sum of the repeated defect quantity per model, code and glass.
SELECT model AS MODEL, code AS CODE, glass_id AS GLASS_ID, count(*) AS ROWS,
       avg(q) AS Q_MEAN, max(q) AS Q_MAX, coalesce(sum(q), 0.0) AS Q_SUM
FROM (SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q FROM glass_history)
GROUP BY model, code, glass_id
