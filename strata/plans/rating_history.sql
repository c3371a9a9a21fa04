WITH held AS (SELECT userId, movieId, max(rating) AS rating, timestamp AS valid_from FROM ratings GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY userId, movieId ORDER BY valid_from) AS valid_to FROM held
