-- Departments ranked by accident count; ties share a rank with no gaps.
WITH g AS (
    SELECT dep, count(*)::BIGINT AS nb_accidents
    FROM (SELECT DISTINCT * FROM caract WHERE Num_Acc IS NOT NULL) GROUP BY dep
)
SELECT dep, nb_accidents, (dense_rank() OVER (ORDER BY nb_accidents DESC))::INTEGER AS rang
FROM g ORDER BY rang, dep
