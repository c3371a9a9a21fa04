-- Accidents and persons killed per map cell of a hundredth of a degree.
WITH c AS (
    SELECT DISTINCT Num_Acc, trim(replace(lat, ',', '.')) AS la, trim(replace("long", ',', '.')) AS lo
    FROM caract WHERE Num_Acc IS NOT NULL
),
n AS (SELECT Num_Acc, TRY_CAST(la AS DECIMAL(38,20)) AS la, TRY_CAST(lo AS DECIMAL(38,20)) AS lo FROM c),
cells AS (
    SELECT DISTINCT Num_Acc, (floor(la * 100) / 100)::DECIMAL(5,2) AS lat_cell, (floor(lo * 100) / 100)::DECIMAL(5,2) AS long_cell
    FROM n WHERE la BETWEEN -22 AND 51.1 AND lo BETWEEN -178 AND 168
),
k AS (
    SELECT Num_Acc, count(*) AS killed FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL) WHERE grav = 2 GROUP BY ALL
)
SELECT lat_cell, long_cell, count(*)::BIGINT AS n_accidents, coalesce(sum(killed), 0)::BIGINT AS n_killed
FROM cells LEFT JOIN k USING (Num_Acc) GROUP BY ALL
