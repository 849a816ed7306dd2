WITH flows AS (
    SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS rides,
           count(*) FILTER (provider = 'yellow') AS yellow_rides, count(*) FILTER (provider = 'uber') AS uber_rides,
           count(*) FILTER (provider = 'lyft') AS lyft_rides, count(*) FILTER (provider = 'via') AS via_rides,
           count(*) FILTER (provider = 'juno') AS juno_rides, count(*) FILTER (provider = 'other') AS other_rides
    FROM trips
    LEFT JOIN zones origin ON origin.locationid = pickup_location_id
    LEFT JOIN zones destination ON destination.locationid = dropoff_location_id
    GROUP BY ALL
)
SELECT flow.*, coalesce(back.rides, 0) AS reverse_rides,
       flow.rides / sum(flow.rides) OVER (PARTITION BY flow.pickup_borough) AS origin_share
FROM flows flow
LEFT JOIN flows back ON back.pickup_borough IS NOT DISTINCT FROM flow.dropoff_borough
                    AND back.dropoff_borough IS NOT DISTINCT FROM flow.pickup_borough
