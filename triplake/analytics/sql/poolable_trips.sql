SELECT pickup_location_id, dropoff_location_id, count(*) AS rides,
       count(*) FILTER (partners > 0) AS poolable_rides, (sum(partners) // 2)::BIGINT AS partner_pairs,
       poolable_rides / rides AS poolable_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_second
                             RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING) - 1
              AS partners
    FROM trips
)
GROUP BY pickup_location_id, dropoff_location_id
