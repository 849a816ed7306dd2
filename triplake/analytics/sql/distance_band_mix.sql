SELECT provider,
       CASE WHEN trip_distance < 1 THEN 0 WHEN trip_distance < 2 THEN 1 WHEN trip_distance < 5 THEN 2
            WHEN trip_distance < 10 THEN 5 WHEN trip_distance < 20 THEN 10 ELSE 20 END AS band_start_miles,
       count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY provider) AS ride_share,
       sum(fare_amount) / sum(sum(fare_amount)) OVER (PARTITION BY provider) AS revenue_share,
       avg(fare_amount) AS avg_fare, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trips
GROUP BY provider, band_start_miles
