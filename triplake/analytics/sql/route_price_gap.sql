WITH cells AS (
    SELECT provider, pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS rides, avg(fare_amount) AS fare
    FROM trips
    GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, count(*)::INTEGER AS matched_hours,
       sum(u.rides + l.rides)::BIGINT AS matched_rides,
       sum(u.fare * (u.rides + l.rides)) / matched_rides AS uber_fare,
       sum(l.fare * (u.rides + l.rides)) / matched_rides AS lyft_fare,
       uber_fare / lyft_fare AS price_ratio
FROM cells u JOIN cells l USING (pickup_location_id, dropoff_location_id, pickup_hour)
WHERE u.provider = 'uber' AND l.provider = 'lyft'
GROUP BY pickup_location_id, dropoff_location_id
