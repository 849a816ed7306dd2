SELECT feed, file_month, trip_month AS pickup_month,
       date_diff('month', file_month, trip_month)::INTEGER AS months_off,
       count(*) AS trips, sum(fare_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, file_month) AS share_of_file
FROM trips
GROUP BY feed, file_month, trip_month
