-- Rows before and after removing copies and keyless rows, per accident table.
WITH counts AS (
    SELECT 'caract' AS table_name, (SELECT count(*) FROM caract) AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM caract)) AS n_distinct,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM caract) WHERE Num_Acc IS NULL) AS removed_null_key
    UNION ALL SELECT 'lieux', (SELECT count(*) FROM lieux), (SELECT count(*) FROM (SELECT DISTINCT * FROM lieux)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM lieux) WHERE Num_Acc IS NULL)
    UNION ALL SELECT 'vehicules', (SELECT count(*) FROM vehicules), (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicules)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicules) WHERE Num_Acc IS NULL)
    UNION ALL SELECT 'usagers', (SELECT count(*) FROM usagers), (SELECT count(*) FROM (SELECT DISTINCT * FROM usagers)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM usagers) WHERE Num_Acc IS NULL)
)
SELECT table_name,
       rows_before::BIGINT AS rows_before,
       (n_distinct - removed_null_key)::BIGINT AS rows_after,
       (rows_before - n_distinct + removed_null_key)::BIGINT AS rows_removed,
       (rows_before - n_distinct)::BIGINT AS removed_duplicates,
       removed_null_key::BIGINT AS removed_null_key
FROM counts
