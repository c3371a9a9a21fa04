-- Rows read and kept per film table.
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings)::BIGINT AS rows_read, (SELECT count(*) FROM (SELECT userId, movieId, rating, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn FROM ratings) WHERE rn = 1))::BIGINT AS rows_kept
UNION ALL
SELECT 'movies', (SELECT count(*) FROM movies)::BIGINT, (SELECT count(*) FROM movies)::BIGINT
