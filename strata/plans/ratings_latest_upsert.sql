-- The latest rating per user and film (higher rating on a timestamp tie).
SELECT userId, movieId, rating, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn FROM ratings) WHERE rn = 1
