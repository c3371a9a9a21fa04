-- Rides and exact takings per pickup month of the cleaned rides.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*)::BIGINT AS n_trips,
       sum(total_amount::DECIMAL(18,2))::DECIMAL(18,2) AS revenue
FROM (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01') GROUP BY ALL
