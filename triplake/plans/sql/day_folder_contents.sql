-- What each folder of the by-day layout holds. The number of files is up to the writer, so it is left out.
SELECT provider, trip_date, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, sum(fare_amount) AS total_revenue
FROM trips
GROUP BY ALL
