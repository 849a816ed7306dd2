WITH busiest AS (
    SELECT pickup_location_id, dropoff_location_id, provider, true AS is_top
    FROM trips GROUP BY ALL
    ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id, provider LIMIT 500
)
SELECT provider, trip_month, count(*) AS rides, sum(fare_amount) AS revenue, count(is_top) AS top_route_rides,
       coalesce(sum(fare_amount) FILTER (is_top), 0) AS top_route_revenue
FROM trips LEFT JOIN busiest USING (pickup_location_id, dropoff_location_id, provider)
GROUP BY ALL
