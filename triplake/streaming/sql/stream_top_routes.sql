SELECT trip_date, (row_number() OVER busiest)::INTEGER AS route_rank, pickup_location_id, dropoff_location_id,
       count(*) AS rides
FROM trips
GROUP BY trip_date, pickup_location_id, dropoff_location_id
WINDOW busiest AS (PARTITION BY trip_date ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id)
QUALIFY route_rank <= 10
