-- Every defect point with its 18 x 15 mm micro cell and its clamped 6 x 6 macro zone.
WITH c AS (
  SELECT *,
         CAST(floor((def_pnt_x + 900) / 18) AS INTEGER) AS mx,
         CAST(floor((def_pnt_y + 750) / 15) AS INTEGER) AS my,
         CASE WHEN def_pnt_x IS NOT NULL THEN CAST(least(greatest(floor((def_pnt_x + 900) / 300), 0), 5) AS INTEGER) END AS zx,
         CASE WHEN def_pnt_y IS NOT NULL THEN CAST(least(greatest(floor((def_pnt_y + 750) / 250), 0), 5) AS INTEGER) END AS zy
  FROM defect_points
)
SELECT point_id, glass_id, panel_id, code, def_pnt_x, def_pnt_y, ts,
       mx AS MICRO_GRID_X, my AS MICRO_GRID_Y, zx AS MACRO_GRID_X, zy AS MACRO_GRID_Y, 6 * zy + zx + 1 AS MACRO_ID
FROM c
