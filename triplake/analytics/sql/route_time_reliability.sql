SELECT pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS rides,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.95) AS p95_minutes,
       p95_minutes / median_minutes AS planning_index
FROM trips
GROUP BY pickup_location_id, dropoff_location_id, pickup_hour
