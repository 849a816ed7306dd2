SELECT provider, count(*) AS total_rides, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance_miles, avg(trip_duration_minutes) AS avg_duration_min,
       sum(fare_amount) AS total_revenue, avg(speed_mph) AS avg_speed_mph
FROM trips
GROUP BY ALL
