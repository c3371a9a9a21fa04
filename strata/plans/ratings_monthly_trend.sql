-- Mean rating per UTC calendar month with the change from the month before.
WITH d AS (SELECT strftime(DATE '1970-01-01' + floor("timestamp" / 86400)::INTEGER, '%Y-%m') AS month, rating FROM (SELECT DISTINCT * FROM ratings)),
m AS (SELECT month, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM d GROUP BY month)
SELECT *, mean_rating - lag(mean_rating) OVER (ORDER BY month) AS mean_change FROM m
