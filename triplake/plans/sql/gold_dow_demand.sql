SELECT pickup_day_of_week, provider, count(*) AS ride_count, avg(fare_amount) AS avg_fare
FROM trips
GROUP BY ALL
