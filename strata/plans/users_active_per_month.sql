-- Distinct rating users and distinct rating rows per UTC calendar month.
SELECT strftime(DATE '1970-01-01' + floor("timestamp" / 86400)::INTEGER, '%Y-%m') AS month,
       count(DISTINCT userId)::BIGINT AS n_users, count(*)::BIGINT AS n_ratings
FROM (SELECT DISTINCT * FROM ratings) GROUP BY ALL
