WITH labelled AS (
    SELECT *, avg(fare_amount) OVER (PARTITION BY provider) AS provider_fare,
           CASE WHEN pickup_hour IN (7, 8) THEN 'morning_rush' WHEN pickup_hour IN (17, 18, 19) THEN 'evening_rush'
                WHEN pickup_hour IN (22, 23, 0, 1) THEN 'late_night' ELSE 'off_peak' END AS daypart
    FROM trips
)
SELECT provider, daypart, count(*) AS rides,
       count(*) / CASE daypart WHEN 'morning_rush' THEN 2 WHEN 'evening_rush' THEN 3
                               WHEN 'late_night' THEN 4 ELSE 15 END AS rides_per_hour_of_day,
       avg(fare_amount) AS avg_fare, sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       avg(fare_amount) / any_value(provider_fare) AS fare_index
FROM labelled
GROUP BY provider, daypart
