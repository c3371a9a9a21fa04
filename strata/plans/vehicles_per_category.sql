-- Vehicles per vehicle category.
SELECT catv, count(*)::BIGINT AS n_vehicles
FROM (SELECT DISTINCT * FROM vehicules WHERE Num_Acc IS NOT NULL) GROUP BY catv
