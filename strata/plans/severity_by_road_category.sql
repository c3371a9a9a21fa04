-- Persons and percent killed per road category (smallest catr of the accident).
WITH p AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
r AS (SELECT Num_Acc, min(catr) AS catr FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL) GROUP BY Num_Acc),
j AS (SELECT r.catr, p.grav FROM p JOIN r USING (Num_Acc))
SELECT catr, count(*)::BIGINT AS nb_usagers,
       ((20000 * count(*) FILTER (WHERE grav = 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS pct_tues
FROM j GROUP BY catr
