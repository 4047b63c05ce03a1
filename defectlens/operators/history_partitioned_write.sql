-- Distinct history rows with the calendar day of ts.
SELECT DISTINCT *, CAST(ts AS DATE) AS DAY FROM glass_history
