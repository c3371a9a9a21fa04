-- Persons and percent killed per category of the person's vehicle.
WITH p AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL),
j AS (SELECT v.catv, p.grav FROM p JOIN v ON v.Num_Acc = p.Num_Acc AND v.id_vehicule = p.id_vehicule)
SELECT catv, count(*)::BIGINT AS nb_usagers,
       ((20000 * count(*) FILTER (WHERE grav = 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS pct_tues
FROM j GROUP BY catv
