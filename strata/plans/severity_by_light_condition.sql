-- Persons joined to their accident and percent killed per light condition.
WITH persons AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
accidents AS (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL),
joined AS (SELECT a.lum, p.grav FROM persons p JOIN accidents a USING (Num_Acc))
SELECT lum, count(*)::BIGINT AS nb_usagers,
       ((20000 * count(*) FILTER (WHERE grav = 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS pct_tues
FROM joined GROUP BY lum
