-- The twenty busiest weekday-hour slots, ties broken by weekday (Monday first) then hour.
WITH c AS (
    SELECT TRY_CAST(split_part(hrmn, ':', 1) AS INTEGER) AS heure,
           strftime(TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE), '%a') AS jour_semaine
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
g AS (SELECT jour_semaine, heure, count(*)::BIGINT AS nb_accidents FROM c GROUP BY jour_semaine, heure),
o AS (
    SELECT *, row_number() OVER (
        ORDER BY nb_accidents DESC,
                 list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], jour_semaine) ASC NULLS LAST,
                 heure ASC NULLS LAST) AS position
    FROM g
)
SELECT position::INTEGER AS position, jour_semaine, heure, nb_accidents FROM o WHERE position <= 20 ORDER BY position
