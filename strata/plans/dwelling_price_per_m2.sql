-- Price per square metre of each distinct property row.
SELECT id_mutation, type_local, valeur_fonciere, surface_reelle_bati,
       CASE WHEN surface_reelle_bati > 0 AND valeur_fonciere IS NOT NULL THEN valeur_fonciere / surface_reelle_bati END AS prix_m2
FROM (SELECT DISTINCT * FROM mutations)
