-- History rows delivered more than once (all twelve columns equal), with their number of copies.
SELECT *, count(*) AS COPIES FROM glass_history GROUP BY ALL HAVING count(*) > 1
