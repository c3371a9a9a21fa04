-- Per bound rule: values below, inside and above the inclusive bounds, and nulls.
WITH c AS (
    SELECT TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) AS lat,
           TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) AS "long"
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
u AS (SELECT an_nais::DOUBLE AS v FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL)),
l AS (SELECT vma::DOUBLE AS v FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL))
SELECT 'lat' AS column_name, -22.0::DOUBLE AS lower, 51.1::DOUBLE AS upper,
       count(*) FILTER (WHERE lat < -22)::BIGINT AS n_below,
       count(*) FILTER (WHERE lat BETWEEN -22 AND 51.1)::BIGINT AS n_inside,
       count(*) FILTER (WHERE lat > 51.1)::BIGINT AS n_above,
       count(*) FILTER (WHERE lat IS NULL)::BIGINT AS n_null
FROM c
UNION ALL
SELECT 'long', -178.0::DOUBLE, 168.0::DOUBLE,
       count(*) FILTER (WHERE "long" < -178)::BIGINT, count(*) FILTER (WHERE "long" BETWEEN -178 AND 168)::BIGINT,
       count(*) FILTER (WHERE "long" > 168)::BIGINT, count(*) FILTER (WHERE "long" IS NULL)::BIGINT
FROM c
UNION ALL
SELECT 'an_nais', 1900.0::DOUBLE, 2024.0::DOUBLE,
       count(*) FILTER (WHERE v < 1900)::BIGINT, count(*) FILTER (WHERE v BETWEEN 1900 AND 2024)::BIGINT,
       count(*) FILTER (WHERE v > 2024)::BIGINT, count(*) FILTER (WHERE v IS NULL)::BIGINT
FROM u
UNION ALL
SELECT 'vma', 0.0::DOUBLE, 300.0::DOUBLE,
       count(*) FILTER (WHERE v < 0)::BIGINT, count(*) FILTER (WHERE v BETWEEN 0 AND 300)::BIGINT,
       count(*) FILTER (WHERE v > 300)::BIGINT, count(*) FILTER (WHERE v IS NULL)::BIGINT
FROM l
