-- Per accident: persons, counts by severity and the worst outcome.
WITH a AS (SELECT DISTINCT Num_Acc FROM caract WHERE Num_Acc IS NOT NULL),
p AS (SELECT DISTINCT * FROM usagers),
g AS (
    SELECT Num_Acc, count(*) AS n_persons,
           count(*) FILTER (WHERE grav = 2) AS n_killed,
           count(*) FILTER (WHERE grav = 3) AS n_hospitalised,
           count(*) FILTER (WHERE grav = 4) AS n_light,
           count(*) FILTER (WHERE grav = 1) AS n_unhurt
    FROM p GROUP BY Num_Acc
)
SELECT a.Num_Acc,
       coalesce(n_persons, 0)::BIGINT AS n_persons,
       coalesce(n_killed, 0)::BIGINT AS n_killed,
       coalesce(n_hospitalised, 0)::BIGINT AS n_hospitalised,
       coalesce(n_light, 0)::BIGINT AS n_light,
       CASE WHEN n_killed > 0 THEN 'killed'
            WHEN n_hospitalised > 0 THEN 'hospitalised'
            WHEN n_light > 0 THEN 'light'
            WHEN n_unhurt > 0 THEN 'unhurt' END AS worst
FROM a LEFT JOIN g USING (Num_Acc)
