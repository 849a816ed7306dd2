SELECT feed, trip_end, location_id, count(*) AS trips, sum(fare_amount) AS revenue,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT *, 'pickup' AS trip_end, pickup_location_id AS location_id FROM trips
    UNION ALL
    SELECT *, 'dropoff', dropoff_location_id FROM trips
)
WHERE location_id NOT IN (SELECT locationid FROM zones)
GROUP BY ALL
