-- The filter's second pass counts exactly, so the result can be stated by counting every route.
SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_rides,
       (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM trips
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY estimated_rides * 500 > total_rides
