-- Defect points whose glass never appears in the production history.
SELECT DISTINCT point_id AS POINT_ID, glass_id AS GLASS_ID, code AS CODE, ts AS TS
FROM defect_points WHERE glass_id NOT IN (SELECT glass_id FROM glass_history)
