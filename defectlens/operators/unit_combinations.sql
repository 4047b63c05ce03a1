WITH g AS (
  SELECT model, code, glass_id, avg(CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END) AS q
  FROM glass_history WHERE glass_id <> 'GL000000000000' GROUP BY ALL HAVING q IS NOT NULL
), u AS (
  SELECT DISTINCT h.model, h.code, h.glass_id, machine_id AS u, q
  FROM glass_history h JOIN g USING (model, code, glass_id) WHERE machine IS DISTINCT FROM 'CST_SLOT'
), s1 AS (SELECT model, code, u, avg(q) AS d FROM u GROUP BY ALL
), s2 AS (
  SELECT a.model, a.code, a.u AS u1, b.u AS u2, count(*) AS n, avg(a.q) AS d
  FROM u a JOIN u b ON a.model = b.model AND a.code = b.code AND a.glass_id = b.glass_id AND a.u < b.u GROUP BY ALL
), s3 AS (
  SELECT a.model, a.code, a.u AS u1, b.u AS u2, c.u AS u3, count(*) AS n, avg(a.q) AS d
  FROM u a JOIN u b ON a.model = b.model AND a.code = b.code AND a.glass_id = b.glass_id AND a.u < b.u
  JOIN u c ON a.model = c.model AND a.code = c.code AND a.glass_id = c.glass_id AND b.u < c.u GROUP BY ALL HAVING n >= 10
), found AS (
  SELECT p.model, p.code, u1, u2, NULL AS u3, n, p.d, greatest(a.d, b.d) AS part
  FROM s2 p JOIN s1 a ON (a.model, a.code, a.u) = (p.model, p.code, u1) JOIN s1 b ON (b.model, b.code, b.u) = (p.model, p.code, u2)
  UNION ALL
  SELECT t.model, t.code, t.u1, t.u2, t.u3, t.n, t.d, greatest(a.d, b.d, c.d, x.d, y.d, z.d)
  FROM s3 t JOIN s1 a ON (a.model, a.code, a.u) = (t.model, t.code, t.u1) JOIN s1 b ON (b.model, b.code, b.u) = (t.model, t.code, t.u2)
  JOIN s1 c ON (c.model, c.code, c.u) = (t.model, t.code, t.u3) JOIN s2 x ON (x.model, x.code, x.u1, x.u2) = (t.model, t.code, t.u1, t.u2)
  JOIN s2 y ON (y.model, y.code, y.u1, y.u2) = (t.model, t.code, t.u1, t.u3) JOIN s2 z ON (z.model, z.code, z.u1, z.u2) = (t.model, t.code, t.u2, t.u3)
)
SELECT model AS MODEL, code AS CODE, u1 AS UNIT_1, u2 AS UNIT_2, u3 AS UNIT_3, n AS GLASSES, d AS DPU, part AS PART_DPU, d - part AS EXCESS
FROM found WHERE n >= 10 AND round(d - part, 9) >= 0.5
