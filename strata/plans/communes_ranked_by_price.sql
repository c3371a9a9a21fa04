-- The ten most expensive communes per department by mean price per square metre.
WITH d AS (SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2 FROM (SELECT DISTINCT * FROM mutations) WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1 AND type_local IN ('Maison', 'Appartement') AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0),
c AS (SELECT code_commune, min(code_departement) AS code_departement, min(nom_commune) AS nom_commune, avg(prix_m2) AS mean_prix_m2 FROM d GROUP BY code_commune),
r AS (SELECT *, dense_rank() OVER (PARTITION BY code_departement ORDER BY mean_prix_m2 DESC) AS rang FROM c)
SELECT code_departement, code_commune, nom_commune, mean_prix_m2, rang::INTEGER AS rang FROM r WHERE rang <= 10
