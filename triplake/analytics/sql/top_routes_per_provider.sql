WITH routes AS (
    SELECT provider, pickup_location_id, dropoff_location_id, count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM trips
    GROUP BY ALL
)
SELECT provider, (row_number() OVER busiest)::INTEGER AS route_rank, pickup_location_id, dropoff_location_id,
       origin.zone_name AS pickup_zone_name, destination.zone_name AS dropoff_zone_name, rides, avg_fare,
       sum(rides) OVER busiest / sum(rides) OVER (PARTITION BY provider) AS cumulative_share
FROM routes
LEFT JOIN zones origin ON origin.locationid = pickup_location_id
LEFT JOIN zones destination ON destination.locationid = dropoff_location_id
WINDOW busiest AS (PARTITION BY provider ORDER BY rides DESC, pickup_location_id, dropoff_location_id)
QUALIFY route_rank <= 20
