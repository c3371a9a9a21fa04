WITH accident AS (
  SELECT dep, trim(regexp_replace(strip_accents(lower(adr)), '\s+', ' ', 'g')) AS accident_street, count(DISTINCT Num_Acc) AS n_accidents
  FROM caract WHERE Num_Acc IS NOT NULL GROUP BY ALL),
sale AS (
  SELECT code_departement AS dep, trim(regexp_replace(strip_accents(lower(adresse_nom_voie)), '\s+', ' ', 'g')) AS sale_street,
    count(DISTINCT id_mutation) AS n_sales
  FROM mutations GROUP BY ALL)
SELECT dep, accident_street, sale_street, levenshtein(accident_street, sale_street)::int AS distance, n_accidents, n_sales
FROM accident JOIN sale USING (dep)
WHERE accident_street <> '' AND sale_street <> '' AND abs(length(accident_street) - length(sale_street)) <= 2
  AND levenshtein(accident_street, sale_street) <= 2
