-- Rows, distinct rows and surplus copies per raw accident table.
WITH counts AS (
    SELECT 'caract' AS table_name, (SELECT count(*) FROM caract) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM caract)) AS n_distinct
    UNION ALL SELECT 'lieux', (SELECT count(*) FROM lieux), (SELECT count(*) FROM (SELECT DISTINCT * FROM lieux))
    UNION ALL SELECT 'vehicules', (SELECT count(*) FROM vehicules), (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicules))
    UNION ALL SELECT 'usagers', (SELECT count(*) FROM usagers), (SELECT count(*) FROM (SELECT DISTINCT * FROM usagers))
)
SELECT table_name, n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct,
       (n_rows - n_distinct)::BIGINT AS n_duplicates
FROM counts
