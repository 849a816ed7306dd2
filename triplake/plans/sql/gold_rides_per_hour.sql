SELECT provider, trip_date, pickup_hour, count(*) AS ride_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_min,
       sum(fare_amount) AS total_revenue
FROM trips
GROUP BY ALL
