-- Accidents per weekday and hour of day, busiest first.
WITH c AS (
    SELECT TRY_CAST(split_part(hrmn, ':', 1) AS INTEGER) AS heure,
           strftime(TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE), '%a') AS jour_semaine
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
)
SELECT jour_semaine, heure, count(*)::BIGINT AS nb_accidents
FROM c GROUP BY jour_semaine, heure ORDER BY nb_accidents DESC
