-- History rows of the four greatest distinct ISO weeks.
WITH x AS (SELECT *, coalesce(week_label, strftime(ts, '%G-%V')) AS WEEK FROM glass_history),
k AS (SELECT DISTINCT WEEK FROM x WHERE WEEK IS NOT NULL ORDER BY WEEK DESC LIMIT 4)
SELECT x.* FROM x WHERE x.WEEK IN (SELECT WEEK FROM k)
