WITH rows AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings),
means AS (
  SELECT *, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS mean_before FROM rows
  WINDOW earlier AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT userId, movieId, rating, timestamp, n_before, mean_before, rating - mean_before AS deviation FROM means
