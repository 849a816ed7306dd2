WITH ranked AS (
    SELECT trip_month,
           row_number() OVER (PARTITION BY trip_month ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id)
               AS route_rank,
           pickup_location_id, dropoff_location_id, count(*) AS rides
    FROM trips
    GROUP BY trip_month, pickup_location_id, dropoff_location_id
)
SELECT later.*, coalesce(earlier.rides, 0) AS previous_rides, earlier.route_rank AS previous_rank,
       earlier.route_rank - later.route_rank AS rank_gain
FROM ranked later
LEFT JOIN ranked earlier ON earlier.trip_month + INTERVAL 1 MONTH = later.trip_month
                        AND earlier.pickup_location_id = later.pickup_location_id
                        AND earlier.dropoff_location_id = later.dropoff_location_id
WHERE later.route_rank <= 100
