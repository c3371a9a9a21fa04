-- Severity by weather, as stored in the single-file gold copies.
WITH persons AS (
    SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL
),
accidents AS (
    SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL
),
joined AS (
    SELECT a.atm, p.grav FROM persons p JOIN accidents a USING (Num_Acc)
)
SELECT
    atm,
    count(*)::BIGINT AS nb_usagers,
    ((20000 * count(*) FILTER (WHERE grav = 2) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS pct_tues
FROM joined
GROUP BY atm
ORDER BY pct_tues DESC
