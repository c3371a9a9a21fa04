-- Rating activity per user over distinct rating rows.
SELECT userId, count(*)::BIGINT AS n_ratings, count(DISTINCT movieId)::BIGINT AS n_movies, avg(rating) AS mean_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT * FROM ratings) GROUP BY userId
