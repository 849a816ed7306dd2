-- With the republished months in place.
SELECT CASE WHEN trip_date IS NOT NULL THEN 'rides_per_hour' WHEN pickup_day_of_week IS NOT NULL THEN 'dow_demand'
            WHEN pickup_location_id IS NOT NULL THEN 'top_routes' ELSE 'provider_summary' END AS table_name, *
FROM (
    SELECT provider, trip_date, pickup_hour, pickup_day_of_week, pickup_location_id, dropoff_location_id,
           count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM trips
    GROUP BY provider, GROUPING SETS ((trip_date, pickup_hour), (), pickup_day_of_week,
                                      (pickup_location_id, dropoff_location_id))
)
QUALIFY table_name != 'top_routes' OR row_number() OVER (
    PARTITION BY table_name ORDER BY rides DESC, pickup_location_id, dropoff_location_id, provider) <= 500
