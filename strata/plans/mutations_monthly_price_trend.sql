-- Monthly dwelling sales and mean price per square metre with the change from the month before.
WITH d AS (SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2 FROM (SELECT DISTINCT * FROM mutations) WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1 AND type_local IN ('Maison', 'Appartement') AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0),
m AS (SELECT substr(date_mutation, 1, 7) AS month, count(DISTINCT id_mutation)::BIGINT AS n_transactions, avg(prix_m2) AS mean_prix_m2 FROM d GROUP BY ALL)
SELECT *, 100 * (mean_prix_m2 / lag(mean_prix_m2) OVER (ORDER BY month) - 1) AS change_pct FROM m
