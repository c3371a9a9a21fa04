-- Coordinates parsed from decimal-comma text and nulled outside the national bounds.
WITH c AS (
    SELECT Num_Acc, lat AS lat_text, "long" AS long_text,
           TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) AS la,
           TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) AS lo
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
)
SELECT Num_Acc, lat_text, long_text,
       CASE WHEN la BETWEEN -22 AND 51.1 THEN la END AS lat,
       CASE WHEN lo BETWEEN -178 AND 168 THEN lo END AS "long"
FROM c
