SELECT pickup_location_id, dropoff_location_id, provider, count(*) AS ride_count,
       avg(fare_amount) AS avg_fare, avg(trip_duration_minutes) AS avg_duration_min
FROM trips
GROUP BY ALL
ORDER BY ride_count DESC, pickup_location_id, dropoff_location_id, provider
LIMIT 500
