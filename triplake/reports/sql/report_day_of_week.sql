SELECT pickup_day_of_week, provider, count(*) AS total_rides,
       coalesce(round(TRY_CAST(avg(fare_amount) AS DECIMAL(38, 8)), 2), avg(fare_amount)) AS avg_fare_usd,
       dayname(pickup_datetime) AS day_name
FROM trips
GROUP BY ALL
ORDER BY pickup_day_of_week, provider
