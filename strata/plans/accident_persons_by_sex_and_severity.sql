SELECT sexe, grav, count(*) AS n_persons
FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IN (SELECT Num_Acc FROM caract WHERE Num_Acc IS NOT NULL))
GROUP BY sexe, grav
