-- Accidents per day of 2024 with the cumulative count since January 1.
WITH c AS (
    SELECT Num_Acc, TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE) AS accident_date
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
d AS (
    SELECT accident_date, count(DISTINCT Num_Acc)::BIGINT AS n_accidents
    FROM c WHERE year(accident_date) = 2024 GROUP BY accident_date
)
SELECT accident_date, n_accidents,
       (sum(n_accidents) OVER (ORDER BY accident_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_total
FROM d
