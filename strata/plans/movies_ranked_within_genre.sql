-- The five best-rated films of each genre among films with at least twenty latest ratings.
WITH l AS (SELECT userId, movieId, rating, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn FROM ratings) WHERE rn = 1),
f AS (SELECT movieId, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM l GROUP BY movieId HAVING count(*) >= 20),
g AS (SELECT movieId, title, unnest(string_split(genres, '|')) AS genre FROM movies),
j AS (SELECT g.genre, f.movieId, g.title, f.n_ratings, f.mean_rating FROM f JOIN g USING (movieId) WHERE g.genre <> '(no genres listed)'),
r AS (SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY mean_rating DESC) AS rang FROM j)
SELECT genre, movieId, title, n_ratings, mean_rating, rang::INTEGER AS rang FROM r WHERE rang <= 5
