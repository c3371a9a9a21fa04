-- Valid distinct rides per payment type: rides, exact takings and mean tip share of the fare.
SELECT payment_type, count(*)::BIGINT AS n_trips, sum(total_amount::DECIMAL(18,2))::DECIMAL(18,2) AS revenue,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END) AS mean_tip_share
FROM (SELECT DISTINCT * FROM trips
      WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01')
GROUP BY payment_type
