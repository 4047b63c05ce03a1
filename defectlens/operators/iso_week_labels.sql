-- Every history row with WEEK: the supplied label, else the ISO year-week of ts.
SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS WEEK
FROM glass_history
