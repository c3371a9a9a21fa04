-- Raw rows, kept rows and kept transactions per department.
WITH k AS (SELECT DISTINCT * FROM mutations WHERE valeur_fonciere IS NOT NULL AND valeur_fonciere > 1),
raw AS (SELECT code_departement, count(*) AS n_rows_in FROM mutations GROUP BY ALL),
kept AS (SELECT code_departement, count(*) AS n_rows_kept, count(DISTINCT id_mutation) AS n_transactions FROM k GROUP BY ALL)
SELECT coalesce(raw.code_departement, kept.code_departement) AS code_departement,
       coalesce(n_rows_in, 0)::BIGINT AS n_rows_in, coalesce(n_rows_kept, 0)::BIGINT AS n_rows_kept,
       coalesce(n_transactions, 0)::BIGINT AS n_transactions
FROM raw FULL OUTER JOIN kept ON raw.code_departement IS NOT DISTINCT FROM kept.code_departement
