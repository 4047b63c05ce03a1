-- Units of the history missing from the equipment registry, with their activity.
SELECT machine_id AS MACHINE_ID, count(*) AS ROWS, count(DISTINCT glass_id) AS GLASSES, min(ts) AS FIRST_TS,
       max(ts) AS LAST_TS
FROM glass_history WHERE machine_id NOT IN (SELECT machine_id FROM equipment) GROUP BY machine_id
