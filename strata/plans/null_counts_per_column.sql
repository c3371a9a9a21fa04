-- Nulls per column of each cleaned accident table (copies and keyless rows removed, bounds applied).
WITH c AS (
    SELECT * REPLACE (
        CASE WHEN TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) BETWEEN -22 AND 51.1
             THEN TRY_CAST(trim(replace(lat, ',', '.')) AS DOUBLE) END AS lat,
        CASE WHEN TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) BETWEEN -178 AND 168
             THEN TRY_CAST(trim(replace("long", ',', '.')) AS DOUBLE) END AS "long")
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
),
l AS (
    SELECT * REPLACE (CASE WHEN vma BETWEEN 0 AND 300 THEN vma END AS vma)
    FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL)
),
v AS (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL),
u AS (
    SELECT * REPLACE (CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais)
    FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL)
),
cm AS (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM c),
lm AS (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM l),
vm AS (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM v),
um AS (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM u)
SELECT 'caract' AS table_name, column_name, count(*) FILTER (WHERE x = chr(0))::BIGINT AS n_null
FROM (UNPIVOT cm ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name
UNION ALL
SELECT 'lieux', column_name, count(*) FILTER (WHERE x = chr(0))::BIGINT
FROM (UNPIVOT lm ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name
UNION ALL
SELECT 'vehicules', column_name, count(*) FILTER (WHERE x = chr(0))::BIGINT
FROM (UNPIVOT vm ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name
UNION ALL
SELECT 'usagers', column_name, count(*) FILTER (WHERE x = chr(0))::BIGINT
FROM (UNPIVOT um ON COLUMNS(*) INTO NAME column_name VALUE x) GROUP BY column_name
