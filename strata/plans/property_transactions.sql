SELECT id_mutation, n_rows, valeur_fonciere, surface_bati,
       CASE WHEN surface_bati > 0 THEN valeur_fonciere / surface_bati END AS prix_m2
FROM (
    SELECT id_mutation, count(*) AS n_rows, sum(surface_reelle_bati) AS surface_bati,
           CASE WHEN count(DISTINCT valeur_fonciere) = 1 THEN min(valeur_fonciere) END AS valeur_fonciere
    FROM (SELECT DISTINCT * FROM mutations) GROUP BY id_mutation
)
