-- Every ride with its pickup zone's borough and name.
SELECT t.tpep_pickup_datetime, t.PULocationID, t.total_amount, z.Borough AS pu_borough, z.Zone AS pu_zone
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
