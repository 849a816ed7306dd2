SELECT provider, count(*) AS total_rides,
       coalesce(round(TRY_CAST(avg(fare_amount) AS DECIMAL(38, 8)), 2), avg(fare_amount)) AS avg_fare_usd,
       coalesce(round(TRY_CAST(avg(tip_amount) AS DECIMAL(38, 8)), 2), avg(tip_amount)) AS avg_tip_usd,
       coalesce(round(TRY_CAST(avg(trip_distance) AS DECIMAL(38, 8)), 2),
                avg(trip_distance)) AS avg_distance_miles,
       coalesce(round(TRY_CAST(avg(trip_duration_minutes) AS DECIMAL(38, 8)), 1),
                avg(trip_duration_minutes)) AS avg_duration_min,
       coalesce(round(TRY_CAST(sum(fare_amount) AS DECIMAL(38, 8)), 2), sum(fare_amount)) AS total_revenue_usd,
       coalesce(round(TRY_CAST(avg(speed_mph) AS DECIMAL(38, 8)), 1), avg(speed_mph)) AS avg_speed_mph
FROM trips
GROUP BY ALL
ORDER BY total_rides DESC, provider
