SELECT provider, trip_month, pickup_hour, pickup_location_id, count(*) AS ride_count,
       sum(fare_amount) AS total_revenue, sum(trip_distance) AS total_distance,
       sum(trip_duration_minutes) AS total_minutes
FROM trips
GROUP BY CUBE (provider, trip_month, pickup_hour, pickup_location_id)
HAVING count(*) > 0
