WITH hours AS (
    SELECT trip_date, provider, pickup_hour, count(*) AS rides, avg(fare_amount) AS fare, sum(fare_amount) AS revenue
    FROM trips
    GROUP BY ALL
)
SELECT trip_date, provider, sum(rides)::BIGINT AS total_rides,
       coalesce(round(TRY_CAST(avg(fare) AS DECIMAL(38, 8)), 2), avg(fare)) AS avg_fare_usd,
       coalesce(round(TRY_CAST(sum(revenue) AS DECIMAL(38, 8)), 2), sum(revenue)) AS total_revenue_usd
FROM hours
GROUP BY ALL
ORDER BY trip_date, provider
