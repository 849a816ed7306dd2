SELECT provider, count(*) AS silver_rides, count(DISTINCT (trip_date, pickup_hour)) AS hourly_rows,
       count(*) AS gold_rides, sum(fare_amount) AS gold_revenue
FROM trips
GROUP BY ALL
