WITH hours AS (
    SELECT pickup_location_id, if(isodow(trip_date) >= 6, 'weekend', 'weekday') AS day_type, pickup_hour,
           count(*) AS rides
    FROM trips
    GROUP BY ALL
)
SELECT pickup_location_id, day_type,
       (row_number() OVER (zone_day ORDER BY rides DESC, pickup_hour))::INTEGER AS peak_rank,
       zone_name, pickup_hour, rides, rides / sum(rides) OVER zone_day AS share_of_day
FROM hours LEFT JOIN zones ON locationid = pickup_location_id
WINDOW zone_day AS (PARTITION BY pickup_location_id, day_type)
QUALIFY peak_rank <= 3
