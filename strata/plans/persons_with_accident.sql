-- Each person joined to the weather of their accident.
SELECT Num_Acc, p.id_usager, p.grav, a.atm
FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL) p
JOIN (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL) a USING (Num_Acc)
