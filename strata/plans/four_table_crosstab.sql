-- Persons by road category and vehicle category, with counts per severity.
WITH p AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
a AS (SELECT DISTINCT Num_Acc FROM caract WHERE Num_Acc IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL),
r AS (SELECT Num_Acc, min(catr) AS catr FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL) GROUP BY Num_Acc),
j AS (
    SELECT r.catr, v.catv, p.grav
    FROM p
    JOIN a ON a.Num_Acc = p.Num_Acc
    LEFT JOIN v ON v.Num_Acc = p.Num_Acc AND v.id_vehicule = p.id_vehicule
    LEFT JOIN r ON r.Num_Acc = p.Num_Acc
)
SELECT catr, catv, count(*)::BIGINT AS n_persons,
       count(*) FILTER (WHERE grav = 1)::BIGINT AS n_unhurt,
       count(*) FILTER (WHERE grav = 2)::BIGINT AS n_killed,
       count(*) FILTER (WHERE grav = 3)::BIGINT AS n_hospitalised,
       count(*) FILTER (WHERE grav = 4)::BIGINT AS n_light
FROM j GROUP BY catr, catv
