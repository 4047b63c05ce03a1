-- Every summary row tagged with its code's worst-code label, or 'ignore'.
WITH f AS (SELECT * FROM dpu_rollup WHERE window_frame = 'DATE' AND period IS NOT NULL),
kp AS (SELECT DISTINCT factory, product, period FROM
         (SELECT *, dense_rank() OVER (PARTITION BY factory, product ORDER BY period DESC) AS pr FROM f) WHERE pr <= 2),
m AS (SELECT factory, product, process_desc, code, avg(dpu) AS md
      FROM f JOIN kp USING (factory, product, period) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY factory, product, process_desc
                                   ORDER BY round(md, 9) DESC NULLS LAST, code) AS rn FROM m),
top AS (SELECT factory, product, process_desc, code, ['1st', '2nd', '3rd', '4th', '5th'][rn] AS lbl FROM r WHERE rn <= 5)
SELECT d.*,
       CASE WHEN d.window_frame = 'DATE' AND kp.period IS NOT NULL AND t.lbl IS NOT NULL THEN t.lbl ELSE 'ignore' END
         AS DPU_RANK
FROM dpu_rollup d
LEFT JOIN kp ON kp.factory = d.factory AND kp.product = d.product AND kp.period = d.period
LEFT JOIN top t ON t.factory = d.factory AND t.product = d.product AND t.process_desc = d.process_desc
               AND t.code = d.code
