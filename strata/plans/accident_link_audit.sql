-- Rows that a join between two accident tables would lose or repeat.
WITH c AS (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL),
l AS (SELECT DISTINCT * FROM lieux WHERE Num_Acc IS NOT NULL),
v AS (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL),
u AS (SELECT DISTINCT * FROM usagers WHERE Num_Acc IS NOT NULL),
links AS (
    SELECT 'lieux' AS child, 'caract' AS parent, (SELECT count(*) FROM c WHERE c.Num_Acc = l.Num_Acc) AS n FROM l
    UNION ALL SELECT 'vehicules', 'caract', (SELECT count(*) FROM c WHERE c.Num_Acc = v.Num_Acc) FROM v
    UNION ALL SELECT 'usagers', 'caract', (SELECT count(*) FROM c WHERE c.Num_Acc = u.Num_Acc) FROM u
    UNION ALL SELECT 'usagers', 'vehicules',
        (SELECT count(*) FROM v WHERE v.Num_Acc = u.Num_Acc AND v.id_vehicule = u.id_vehicule) FROM u
),
childless AS (
    SELECT 'lieux' AS child, 'caract' AS parent, count(*) AS n FROM c WHERE Num_Acc NOT IN (SELECT Num_Acc FROM l)
    UNION ALL SELECT 'vehicules', 'caract', count(*) FROM c WHERE Num_Acc NOT IN (SELECT Num_Acc FROM v)
    UNION ALL SELECT 'usagers', 'caract', count(*) FROM c WHERE Num_Acc NOT IN (SELECT Num_Acc FROM u)
    UNION ALL SELECT 'usagers', 'vehicules', count(*) FROM v
        WHERE NOT EXISTS (SELECT 1 FROM u WHERE v.Num_Acc = u.Num_Acc AND v.id_vehicule = u.id_vehicule)
)
SELECT child, parent, count(links.n)::BIGINT AS n_rows, count(*) FILTER (WHERE links.n = 0)::BIGINT AS n_orphans,
       count(*) FILTER (WHERE links.n > 1)::BIGINT AS n_repeated, any_value(childless.n)::BIGINT AS n_childless
FROM childless LEFT JOIN links USING (child, parent) GROUP BY child, parent
