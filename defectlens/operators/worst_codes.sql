-- Five worst codes by mean DPU over the two latest DATE periods per factory and product.
WITH f AS (SELECT * FROM dpu_rollup WHERE window_frame = 'DATE' AND period IS NOT NULL),
k AS (SELECT *, dense_rank() OVER (PARTITION BY factory, product ORDER BY period DESC) AS pr FROM f),
m AS (SELECT factory, product, process_desc, code, avg(dpu) AS md FROM k WHERE pr <= 2 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY factory, product, process_desc
                                   ORDER BY round(md, 9) DESC NULLS LAST, code) AS rn FROM m)
SELECT factory AS FACTORY, product AS PRODUCT, process_desc AS PROCESS_DESC, code AS CODE, md AS MEAN_DPU,
       ['1st', '2nd', '3rd', '4th', '5th'][rn] AS RANK_LABEL
FROM r WHERE rn <= 5
