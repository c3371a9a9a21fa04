-- Rows per raw accident table, copies and null keys included.
SELECT 'caract' AS table_name, count(*)::BIGINT AS n_rows FROM caract
UNION ALL SELECT 'lieux', count(*)::BIGINT FROM lieux
UNION ALL SELECT 'vehicules', count(*)::BIGINT FROM vehicules
UNION ALL SELECT 'usagers', count(*)::BIGINT FROM usagers
