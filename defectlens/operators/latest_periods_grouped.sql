-- DATE summary rows of the two latest periods of each factory and product.
WITH f AS (SELECT * FROM dpu_rollup WHERE window_frame = 'DATE' AND period IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY factory, product ORDER BY period DESC) AS rk FROM f)
SELECT factory, product, process_code, process_desc, code, window_frame, period, defect_qty, glass_count, dpu,
       CAST(rk AS INTEGER) AS PERIOD_RANK
FROM r WHERE rk <= 2
