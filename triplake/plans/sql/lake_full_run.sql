WITH busiest AS (
    SELECT count(*) AS rides FROM trips
    GROUP BY pickup_location_id, dropoff_location_id, provider
    ORDER BY rides DESC
    LIMIT 500
)
SELECT 'silver' AS layer, 'yellow' AS table_name, count(*) AS row_count, count(*) AS rides
FROM trips WHERE feed = 'metered'
UNION ALL SELECT 'silver', 'fhvhv', count(*), count(*) FROM trips WHERE feed = 'app'
UNION ALL SELECT 'gold', 'rides_per_hour', count(DISTINCT (provider, trip_date, pickup_hour)), count(*) FROM trips
UNION ALL SELECT 'gold', 'provider_summary', count(DISTINCT provider), count(*) FROM trips
UNION ALL SELECT 'gold', 'top_routes', count(*), coalesce(sum(rides), 0)::BIGINT FROM busiest
UNION ALL SELECT 'gold', 'dow_demand', count(DISTINCT (pickup_day_of_week, provider)), count(*) FROM trips
