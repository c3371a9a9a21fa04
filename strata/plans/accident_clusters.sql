WITH RECURSIVE parsed AS (
  SELECT Num_Acc, TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) AS la, TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) AS lo
  FROM caract WHERE Num_Acc IS NOT NULL),
accidents AS (
  SELECT Num_Acc, min(la) AS la, min(lo) AS lo FROM parsed WHERE la BETWEEN -22 AND 51.1 AND lo BETWEEN -178 AND 168
  GROUP BY Num_Acc HAVING count(DISTINCT (la, lo)) = 1),
near AS (
  SELECT a.Num_Acc AS a, b.Num_Acc AS b FROM accidents a JOIN accidents b ON abs(a.la - b.la) < 0.01
  WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.la - b.la) / 2) ** 2
    + cos(radians(a.la)) * cos(radians(b.la)) * sin(radians(a.lo - b.lo) / 2) ** 2))) <= 1000),
dense AS (SELECT a AS d FROM near GROUP BY a HAVING count(*) >= 3),
links AS (SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
named AS (SELECT a AS d, min(b) AS cluster FROM reach GROUP BY a),
around AS (SELECT near.a, min(cluster) AS cluster FROM near JOIN named ON near.b = named.d GROUP BY near.a)
SELECT Num_Acc, la AS lat, lo AS "long", named.d IS NOT NULL AS dense, coalesce(named.cluster, around.cluster) AS cluster
FROM accidents LEFT JOIN named ON Num_Acc = named.d LEFT JOIN around ON Num_Acc = around.a
