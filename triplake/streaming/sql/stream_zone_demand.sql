SELECT pickup_location_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(*) AS rides, avg(fare_amount) AS avg_fare
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trips
)
GROUP BY ALL
