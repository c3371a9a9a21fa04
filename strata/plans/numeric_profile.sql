-- Distribution of the bounded measures after copies and keyless rows are removed, before bounds.
WITH c AS (
    SELECT TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) AS lat,
           TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) AS "long"
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
u AS (SELECT an_nais::DOUBLE AS v FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL)),
l AS (SELECT vma::DOUBLE AS v FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL))
SELECT 'lat' AS measure, count(lat)::BIGINT AS n, avg(lat) AS mean, stddev_samp(lat) AS stddev,
       min(lat) AS min_value, max(lat) AS max_value FROM c
UNION ALL SELECT 'long', count("long")::BIGINT, avg("long"), stddev_samp("long"), min("long"), max("long") FROM c
UNION ALL SELECT 'an_nais', count(v)::BIGINT, avg(v), stddev_samp(v), min(v), max(v) FROM u
UNION ALL SELECT 'vma', count(v)::BIGINT, avg(v), stddev_samp(v), min(v), max(v) FROM l
