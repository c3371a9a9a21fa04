-- Priced houses and flats with a real surface, one row per distinct lot.
SELECT id_mutation, date_mutation, code_departement, code_commune, nom_commune, type_local, valeur_fonciere, surface_reelle_bati
FROM (SELECT DISTINCT * FROM mutations) WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1 AND type_local IN ('Maison', 'Appartement') AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0
