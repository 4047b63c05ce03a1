-- Defects per glass by the minutes that glasses waited between the photo and the oven step.
WITH h AS (
  SELECT model, code, glass_id, process, ts, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS q
  FROM glass_history WHERE ts IS NOT NULL AND glass_id <> 'GL000000000000'
),
q AS (SELECT model, code, glass_id, max(q) AS q FROM h GROUP BY ALL),
visit AS (SELECT DISTINCT left(process, 4) AS flow, model, code, glass_id, ts FROM h WHERE process IN ('PLN1OVN', 'PLN2OVN')),
photo AS (SELECT DISTINCT left(process, 4) AS flow, model, code, glass_id, ts FROM h WHERE process IN ('PLN1PHT', 'PLN2PHT')),
wait AS (
  SELECT v.flow, v.model, v.code, v.glass_id, v.ts, v.ts - max(p.ts) AS w
  FROM visit v JOIN photo p ON p.flow = v.flow AND p.model IS NOT DISTINCT FROM v.model AND p.code IS NOT DISTINCT FROM v.code
    AND p.glass_id = v.glass_id AND p.ts <= v.ts
  GROUP BY v.flow, v.model, v.code, v.glass_id, v.ts
),
b AS (SELECT DISTINCT flow, model, code, glass_id, CAST(floor(epoch(w) / 300) * 5 AS BIGINT) AS wait_from FROM wait)
SELECT b.flow AS FLOW_GROUP, b.model AS MODEL, b.code AS CODE, wait_from AS WAIT_FROM, count(q.q) AS GLASSES, avg(q.q) AS DPU
FROM b JOIN q ON q.model IS NOT DISTINCT FROM b.model AND q.code IS NOT DISTINCT FROM b.code AND q.glass_id = b.glass_id
GROUP BY ALL
