SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS rides,
       sum(fare_amount) AS revenue, sum(usual_fare) AS usual_revenue, revenue / usual_revenue AS surge_index
FROM (
    SELECT *, avg(fare_amount) OVER (PARTITION BY provider, pickup_location_id, dropoff_location_id) AS usual_fare
    FROM trips
    WHERE feed = 'app'
)
GROUP BY pickup_location_id, hour_start
