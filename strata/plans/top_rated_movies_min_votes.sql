-- The twenty best-rated films with at least fifty latest ratings.
WITH l AS (SELECT userId, movieId, rating, "timestamp" FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn FROM ratings) WHERE rn = 1),
f AS (SELECT movieId, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM l GROUP BY movieId HAVING count(*) >= 50),
o AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movieId) AS rank FROM f)
SELECT o.rank::INTEGER AS rank, o.movieId, m.title, o.n_ratings, o.mean_rating
FROM o LEFT JOIN movies m USING (movieId) WHERE o.rank <= 20 ORDER BY o.rank
