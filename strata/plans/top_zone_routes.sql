-- The ten busiest pickup-to-drop-off pairs among valid distinct rides.
WITH r AS (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'),
c AS (SELECT PULocationID, DOLocationID, count(*)::BIGINT AS n_trips FROM r GROUP BY ALL),
o AS (SELECT *, row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS rank FROM c)
SELECT o.rank::INTEGER AS rank, o.PULocationID, o.DOLocationID, pz.Zone AS pu_zone, dz.Zone AS do_zone, o.n_trips
FROM o LEFT JOIN zones pz ON pz.LocationID = o.PULocationID LEFT JOIN zones dz ON dz.LocationID = o.DOLocationID
WHERE o.rank <= 10 ORDER BY o.rank
