SELECT provider, date_trunc('week', trip_date)::DATE AS week_start, count(*) AS rides,
       sum(fare_amount) AS total_revenue, sum(driver_pay) AS total_driver_pay,
       total_driver_pay / total_revenue AS pay_share,
       60 * total_driver_pay / sum(trip_duration_minutes) AS pay_per_hour,
       count(*) FILTER (driver_pay > fare_amount) AS subsidised_rides
FROM trips
WHERE driver_pay IS NOT NULL
GROUP BY provider, week_start
