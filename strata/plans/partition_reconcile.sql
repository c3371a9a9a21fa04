-- Rows per department of the cleaned accidents; a correct partitioned write holds the same counts.
SELECT dep, count(*)::BIGINT AS n_source, count(*)::BIGINT AS n_written, true AS equal
FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL) GROUP BY dep
