WITH rides AS (
  SELECT DISTINCT * FROM trips
  WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'),
starts AS (SELECT DISTINCT PULocationID, tpep_pickup_datetime AS moment FROM rides),
counted AS (
  SELECT s.PULocationID, s.moment, count(*) AS n FROM starts s JOIN rides r
    ON r.PULocationID = s.PULocationID AND r.tpep_pickup_datetime <= s.moment AND r.tpep_dropoff_datetime > s.moment
  GROUP BY ALL)
SELECT PULocationID, max(n) AS peak_rides, arg_max(moment, (n, -epoch_us(moment))) AS peak_start
FROM counted GROUP BY PULocationID
