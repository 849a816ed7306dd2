WITH routes AS (
    SELECT provider, (trip_month + INTERVAL 1 MONTH)::DATE AS trip_month, pickup_location_id, dropoff_location_id,
           avg(fare_amount) AS old_route_fare
    FROM trips GROUP BY ALL
), before AS (
    SELECT provider, (trip_month + INTERVAL 1 MONTH)::DATE AS trip_month, day(last_day(trips.trip_month)) AS old_days,
           count(*) AS old_rides, avg(fare_amount) AS old_fare, sum(fare_amount) AS previous_revenue
    FROM trips GROUP BY ALL
), now AS (
    SELECT provider, trip_month, day(last_day(trip_month)) AS days, count(*) AS rides, sum(fare_amount) AS revenue,
           coalesce(sum(fare_amount - old_route_fare), 0) AS price_effect
    FROM trips LEFT JOIN routes USING (provider, trip_month, pickup_location_id, dropoff_location_id)
    GROUP BY ALL
)
SELECT provider, trip_month, previous_revenue,
       (days - old_days) * old_rides / old_days * old_fare AS calendar_effect,
       (rides - days * old_rides / old_days) * old_fare AS volume_effect,
       revenue - price_effect - rides * old_fare AS mix_effect,
       price_effect, revenue, old_rides AS previous_rides, rides
FROM now JOIN before USING (provider, trip_month)
