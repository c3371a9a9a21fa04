WITH parsed AS (
  SELECT Num_Acc, TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) AS la, TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) AS lo
  FROM caract WHERE Num_Acc IS NOT NULL),
accidents AS (
  SELECT Num_Acc, min(la) AS la, min(lo) AS lo FROM parsed WHERE la BETWEEN -22 AND 51.1 AND lo BETWEEN -178 AND 168
  GROUP BY Num_Acc HAVING count(DISTINCT (la, lo)) = 1),
places AS (SELECT DISTINCT id_mutation, latitude, longitude FROM mutations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
measured AS (
  SELECT id_mutation, Num_Acc, 2 * 6371000 * asin(sqrt(least(1, sin(radians(la - latitude) / 2) ** 2
    + cos(radians(la)) * cos(radians(latitude)) * sin(radians(lo - longitude) / 2) ** 2))) AS metres
  FROM places JOIN accidents ON abs(la - latitude) < 0.005),
near AS (SELECT id_mutation, count(DISTINCT Num_Acc) AS n, min(metres) AS nearest_m FROM measured WHERE metres <= 500 GROUP BY 1)
SELECT id_mutation, CASE WHEN id_mutation IN (SELECT id_mutation FROM places) THEN coalesce(n, 0) END AS n_accidents, nearest_m
FROM (SELECT DISTINCT id_mutation FROM mutations) LEFT JOIN near USING (id_mutation)
