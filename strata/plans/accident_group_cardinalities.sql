-- Rows and number of department and light-condition groups of the cleaned accidents.
WITH c AS (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL)
SELECT count(*)::BIGINT AS n_rows,
       (count(DISTINCT dep) + max(CASE WHEN dep IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_dep,
       (count(DISTINCT lum) + max(CASE WHEN lum IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_lum
FROM c
