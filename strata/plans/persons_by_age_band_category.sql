-- Persons by ten-year age band (from the bounded birth year) and person category.
WITH p AS (
    SELECT catu, CASE WHEN an_nais BETWEEN 1900 AND 2024 THEN an_nais END AS an_nais
    FROM (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL)
)
SELECT (floor((2024 - an_nais) / 10) * 10)::INTEGER AS age_band, catu, count(*)::BIGINT AS n_persons
FROM p GROUP BY ALL
