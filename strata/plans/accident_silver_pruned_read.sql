-- Cleaned accidents of department 75, coordinates parsed and bounded.
SELECT Num_Acc, jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr,
       CASE WHEN TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) BETWEEN -22 AND 51.1
            THEN TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) END AS lat,
       CASE WHEN TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) BETWEEN -178 AND 168
            THEN TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) END AS "long"
FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
WHERE dep = '75'
