-- Mean and median price per square metre of dwellings per commune.
WITH d AS (SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2 FROM (SELECT DISTINCT * FROM mutations) WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1 AND type_local IN ('Maison', 'Appartement') AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0)
SELECT code_commune, min(nom_commune) AS nom_commune, count(*)::BIGINT AS n_rows, avg(prix_m2) AS mean_prix_m2,
       quantile_cont(prix_m2, 0.5) AS median_prix_m2
FROM d GROUP BY code_commune
