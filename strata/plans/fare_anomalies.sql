-- Rides whose fare lies outside the 1.5-interquartile fences of their pickup zone.
WITH r AS (SELECT DISTINCT * FROM trips),
q AS (
    SELECT PULocationID, quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
    FROM r GROUP BY PULocationID
)
SELECT r.PULocationID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.fare_amount, q.q1, q.q3
FROM r JOIN q USING (PULocationID)
WHERE r.fare_amount < q.q1 - 1.5 * (q.q3 - q.q1) OR r.fare_amount > q.q3 + 1.5 * (q.q3 - q.q1)
