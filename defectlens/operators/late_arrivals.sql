-- Daily rows per process that arrived more than two days after they happened.
SELECT CAST(ts AS DATE) AS DAY, process AS PROCESS, count(*) AS ROWS,
       count(*) FILTER (WHERE date_diff('microsecond', ts, loaded_at) > 172800000000) AS LATE_ROWS,
       count(*) FILTER (WHERE date_diff('microsecond', ts, loaded_at) > 172800000000) / count(*) AS LATE_SHARE,
       max(date_diff('microsecond', ts, loaded_at)) / 3600000000.0 AS MAX_DELAY_HOURS
FROM glass_history WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE), process
