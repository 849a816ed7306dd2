SELECT provider, count(*) AS total_rides,
       coalesce(round(TRY_CAST(avg(fare_amount) AS DECIMAL(38, 8)), 2), avg(fare_amount)) AS avg_fare_usd,
       coalesce(round(TRY_CAST(100 * avg(tip_amount) / avg(fare_amount) AS DECIMAL(38, 8)), 1),
                100 * avg(tip_amount) / avg(fare_amount)) AS tip_rate_pct,
       coalesce(round(TRY_CAST(avg(trip_distance) AS DECIMAL(38, 8)), 2),
                avg(trip_distance)) AS avg_distance_miles,
       coalesce(round(TRY_CAST(avg(fare_amount) / avg(trip_distance) AS DECIMAL(38, 8)), 2),
                avg(fare_amount) / avg(trip_distance)) AS fare_per_mile,
       coalesce(round(TRY_CAST(avg(trip_duration_minutes) AS DECIMAL(38, 8)), 1),
                avg(trip_duration_minutes)) AS avg_duration_min,
       coalesce(round(TRY_CAST(sum(fare_amount) AS DECIMAL(38, 8)), 2), sum(fare_amount)) AS total_revenue_usd
FROM trips
WHERE provider IN ('lyft', 'uber')
GROUP BY ALL
ORDER BY provider
