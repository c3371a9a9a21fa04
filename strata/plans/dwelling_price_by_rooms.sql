-- Valid dwellings per type and number of main rooms: rows and mean price per square metre.
SELECT type_local, nombre_pieces_principales, count(*)::BIGINT AS n_rows, avg(valeur_fonciere / surface_reelle_bati) AS mean_prix_m2
FROM (SELECT DISTINCT * FROM mutations)
WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1 AND type_local IN ('Maison', 'Appartement')
  AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0
GROUP BY ALL
