-- The ingested history: one row per distinct full history row.
SELECT DISTINCT * FROM glass_history
