-- The three departments with most accidents in each month.
WITH c AS (
    SELECT dep, TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE) AS d
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
g AS (SELECT strftime(d, '%Y-%m') AS month, dep, count(*)::BIGINT AS nb_accidents FROM c WHERE d IS NOT NULL GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY nb_accidents DESC) AS rang FROM g)
SELECT month, dep, nb_accidents, rang::INTEGER AS rang FROM r WHERE rang <= 3
