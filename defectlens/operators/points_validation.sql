-- One row per accepted point id: coordinates inside the glass and a time.
SELECT DISTINCT * FROM defect_points
WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL AND abs(def_pnt_x) <= 900 AND abs(def_pnt_y) <= 750
  AND ts IS NOT NULL
