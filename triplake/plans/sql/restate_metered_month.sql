WITH current_records AS (
    SELECT * FROM metered_trips WHERE file_month NOT IN (SELECT file_month FROM metered_restated)
    UNION ALL BY NAME
    SELECT * FROM metered_restated
), timed AS (
    SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                                  date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes
    FROM current_records
), current_hours AS (
    SELECT 'yellow' AS provider, tpep_pickup_datetime::DATE AS trip_date,
           hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS ride_count,
           avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
           avg(minutes) AS avg_duration_min, sum(fare_amount) AS total_revenue
    FROM timed
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND trip_distance > 0 AND fare_amount > 0
      AND passenger_count BETWEEN 1 AND 6 AND minutes BETWEEN 1 AND 300
      AND trip_distance / (minutes / 60 + 0.001) < 100
    GROUP BY ALL
), previous_hours AS (
    SELECT trip_date, pickup_hour, count(*) AS rides FROM trips WHERE feed = 'metered' GROUP BY ALL
)
SELECT current_hours.*, coalesce(previous_hours.rides, 0) AS previous_ride_count
FROM current_hours LEFT JOIN previous_hours USING (trip_date, pickup_hour)
