-- Ride duration in minutes and its band.
WITH d AS (
    SELECT tpep_pickup_datetime, PULocationID,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS duration_min
    FROM trips
)
SELECT *, CASE WHEN duration_min < 0 THEN 'invalid' WHEN duration_min < 5 THEN '0-5'
               WHEN duration_min < 15 THEN '5-15' WHEN duration_min < 30 THEN '15-30'
               WHEN duration_min < 60 THEN '30-60' ELSE '60+' END AS band
FROM d
