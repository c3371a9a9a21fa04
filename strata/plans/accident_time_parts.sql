-- Hour, date and weekday of each cleaned accident row.
WITH c AS (
    SELECT Num_Acc,
           TRY_CAST(split_part(hrmn, ':', 1) AS INTEGER) AS heure,
           TRY_CAST(printf('%04d-%02d-%02d', an, mois, jour) AS DATE) AS accident_date
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
)
SELECT Num_Acc, heure, accident_date, strftime(accident_date, '%a') AS jour_semaine FROM c
