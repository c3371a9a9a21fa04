-- Persons and percent killed per hour of day of the accident.
WITH p AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
a AS (
    SELECT Num_Acc, TRY_CAST(split_part(hrmn, ':', 1) AS INTEGER) AS heure
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
j AS (SELECT a.heure, p.grav FROM p JOIN a USING (Num_Acc) WHERE a.heure BETWEEN 0 AND 23)
SELECT heure, count(*)::BIGINT AS nb_usagers,
       ((20000 * count(*) FILTER (WHERE grav = 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS pct_tues
FROM j GROUP BY heure
