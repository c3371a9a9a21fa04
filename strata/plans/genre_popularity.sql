-- Ratings, rated films and mean rating per genre.
WITH l AS (SELECT userId, movieId, rating, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn FROM ratings) WHERE rn = 1),
g AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
j AS (SELECT g.genre, l.movieId, l.rating FROM l JOIN g USING (movieId) WHERE g.genre <> '(no genres listed)')
SELECT genre, count(*)::BIGINT AS n_ratings, count(DISTINCT movieId)::BIGINT AS n_movies, avg(rating) AS mean_rating
FROM j GROUP BY genre
