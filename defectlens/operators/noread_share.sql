-- Share of rows with the scanner's no-read placeholder glass id per process, line and day.
SELECT process AS PROCESS, line AS LINE, CAST(ts AS DATE) AS DAY, count(*) AS ROWS,
       count(*) FILTER (WHERE glass_id = 'GL000000000000') AS NOREAD_ROWS,
       count(*) FILTER (WHERE glass_id = 'GL000000000000') / count(*) AS SHARE
FROM glass_history WHERE ts IS NOT NULL GROUP BY process, line, CAST(ts AS DATE)
