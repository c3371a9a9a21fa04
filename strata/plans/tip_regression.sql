-- Ordinary least squares of the tip on distance and fare, solved in closed form, with fit scores.
WITH r AS (
    SELECT trip_distance AS x1, fare_amount AS x2, tip_amount AS y
    FROM (SELECT DISTINCT * FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01') WHERE payment_type = 1
),
s AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           covar_pop(x1, x1) AS s11, covar_pop(x2, x2) AS s22, covar_pop(x1, x2) AS s12,
           covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
    FROM r
),
c AS (
    SELECT n, m1, m2, my,
           (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
           (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2
    FROM s
),
e AS (
    SELECT sum(power(r.y - (c.my - c.b1 * c.m1 - c.b2 * c.m2 + c.b1 * r.x1 + c.b2 * r.x2), 2)) AS sse,
           sum(power(r.y - c.my, 2)) AS sst
    FROM r, c
)
SELECT c.n::BIGINT AS n_rows, c.my - c.b1 * c.m1 - c.b2 * c.m2 AS intercept, c.b1 AS coef_distance, c.b2 AS coef_fare,
       sqrt(e.sse / c.n) AS rmse, 1 - e.sse / e.sst AS r2
FROM c, e
