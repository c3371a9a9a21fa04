-- Accidents of exactly two vehicles by the unordered pair of their categories.
WITH v AS (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL),
pairs AS (
    SELECT Num_Acc, min(catv) AS catv_1, CASE WHEN count(catv) = 2 THEN max(catv) END AS catv_2
    FROM v GROUP BY Num_Acc HAVING count(*) = 2
),
p AS (
    SELECT Num_Acc, count(*) AS persons, count(*) FILTER (WHERE grav = 2) AS killed
    FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL) GROUP BY ALL
)
SELECT catv_1, catv_2, count(*)::BIGINT AS n_accidents, coalesce(sum(persons), 0)::BIGINT AS n_persons,
       coalesce(sum(killed), 0)::BIGINT AS n_killed
FROM pairs LEFT JOIN p USING (Num_Acc) GROUP BY ALL
