-- Monthly rides, takings and mean fare with the change in rides from the month before.
WITH r AS (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'),
m AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*)::BIGINT AS n_trips,
           sum(total_amount::DECIMAL(18,2))::DECIMAL(18,2) AS revenue, avg(fare_amount) AS mean_fare
    FROM r GROUP BY ALL
)
SELECT *, (n_trips - lag(n_trips) OVER (ORDER BY pickup_month))::BIGINT AS n_trips_change FROM m
