-- Pickup zones ranked by mean tip on card-paid valid distinct rides.
WITH r AS (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'),
g AS (SELECT PULocationID, count(*)::BIGINT AS n_trips, sum(tip_amount::DECIMAL(38,10))::DOUBLE / count(*) AS mean_tip FROM r WHERE payment_type = 1 GROUP BY ALL)
SELECT g.PULocationID, z.Zone, g.n_trips, g.mean_tip, (dense_rank() OVER (ORDER BY g.mean_tip DESC))::INTEGER AS rang
FROM g LEFT JOIN zones z ON z.LocationID = g.PULocationID
