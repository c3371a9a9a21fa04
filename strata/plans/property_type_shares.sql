-- Rows and share of all rows per type of premises.
WITH d AS (SELECT DISTINCT * FROM mutations)
SELECT type_local, count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY type_local
