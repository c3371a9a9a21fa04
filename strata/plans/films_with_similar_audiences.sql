WITH audience AS (SELECT DISTINCT movieId, userId FROM ratings),
large AS (SELECT movieId, count(*) AS n FROM audience GROUP BY movieId HAVING count(*) >= 20),
common AS (
  SELECT a.movieId AS movie_a, b.movieId AS movie_b, count(*) AS n_common
  FROM audience a JOIN audience b ON a.userId = b.userId AND a.movieId < b.movieId GROUP BY ALL),
measured AS (
  SELECT movie_a, movie_b, n_common, n_common / (a.n + b.n - n_common) AS similarity
  FROM common JOIN large a ON movie_a = a.movieId JOIN large b ON movie_b = b.movieId)
FROM measured WHERE similarity >= 0.3
