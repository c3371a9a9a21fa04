-- Mean fare per mile of valid distinct rides per pickup zone.
SELECT PULocationID, count(*)::BIGINT AS n_trips, avg(fare_amount / trip_distance) AS mean_fare_per_mile
FROM (SELECT DISTINCT * FROM trips
      WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01')
GROUP BY PULocationID
