-- Every ride with defaults where the meter record is missing.
SELECT * REPLACE (
    coalesce(passenger_count, 1) AS passenger_count,
    coalesce(RatecodeID, 1) AS RatecodeID,
    coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    coalesce(congestion_surcharge, 0.0) AS congestion_surcharge,
    coalesce(Airport_fee, 0.0) AS Airport_fee)
FROM trips
