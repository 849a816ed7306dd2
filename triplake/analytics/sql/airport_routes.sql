WITH ends AS (
    SELECT *, 'from' AS direction, pickup_location_id AS here, dropoff_location_id AS there FROM trips
    UNION ALL
    SELECT *, 'to', dropoff_location_id, pickup_location_id FROM trips
)
SELECT here AS airport_location_id, direction, borough AS other_borough, provider, count(*) AS rides,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(trip_duration_minutes) AS avg_duration_min
FROM ends LEFT JOIN zones ON locationid = there
WHERE here IN (SELECT locationid FROM zones WHERE service_zone = 'airport')
GROUP BY ALL
