WITH hours AS (
    SELECT trip_date, provider, pickup_hour, count(*) AS rides, avg(fare_amount) AS fare,
           avg(trip_duration_minutes) AS minutes
    FROM trips
    GROUP BY ALL
)
SELECT pickup_hour, provider, sum(rides)::BIGINT AS total_rides,
       coalesce(round(TRY_CAST(avg(fare) AS DECIMAL(38, 8)), 2), avg(fare)) AS avg_fare_usd,
       coalesce(round(TRY_CAST(avg(minutes) AS DECIMAL(38, 8)), 1), avg(minutes)) AS avg_duration_min
FROM hours
GROUP BY ALL
ORDER BY pickup_hour, provider
