-- Rows per table and partition value of the cleaned accident tables.
SELECT 'caract' AS table_name, dep AS part_value, count(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL) GROUP BY dep
UNION ALL SELECT 'lieux', catr::VARCHAR, count(*)::BIGINT FROM (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL) GROUP BY catr
UNION ALL SELECT 'vehicules', catv::VARCHAR, count(*)::BIGINT FROM (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL) GROUP BY catv
UNION ALL SELECT 'usagers', catu::VARCHAR, count(*)::BIGINT FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL) GROUP BY catu
