-- Rides and exact takings per weekday and hour of distinct rides picked up in the study window.
WITH r AS (
    SELECT DISTINCT * FROM trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
)
SELECT strftime(tpep_pickup_datetime, '%a') AS weekday, hour(tpep_pickup_datetime)::INTEGER AS hour,
       count(*)::BIGINT AS n_trips, sum(total_amount::DECIMAL(18,2))::DECIMAL(18,2) AS revenue
FROM r GROUP BY ALL
