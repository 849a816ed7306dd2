SELECT pickup_location_id, dropoff_location_id, provider, count(*) AS total_rides,
       coalesce(round(TRY_CAST(avg(fare_amount) AS DECIMAL(38, 8)), 2), avg(fare_amount)) AS avg_fare_usd,
       coalesce(round(TRY_CAST(avg(trip_duration_minutes) AS DECIMAL(38, 8)), 1),
                avg(trip_duration_minutes)) AS avg_duration_min
FROM trips
GROUP BY ALL
ORDER BY total_rides DESC, pickup_location_id, dropoff_location_id, provider
LIMIT 20
