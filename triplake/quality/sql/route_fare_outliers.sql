WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS route_median_fare
    FROM trips
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT provider, pickup_datetime, pickup_location_id, dropoff_location_id, fare_amount, route_trips,
       route_median_fare, if(fare_amount > route_median_fare, 'high', 'low') AS direction
FROM trips JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE fare_amount > 2 * route_median_fare OR fare_amount < route_median_fare / 2
