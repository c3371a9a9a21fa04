-- Birth year of each person as read and after the [1900, 2024] bound.
SELECT id_usager, Num_Acc, an_nais AS an_nais_raw,
       CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais
FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL)
