-- Rides per pickup date with a trailing seven-row mean.
WITH r AS (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'),
d AS (SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*)::BIGINT AS n_trips FROM r GROUP BY ALL)
SELECT *, avg(n_trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7 FROM d
