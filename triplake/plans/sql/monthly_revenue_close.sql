-- With the republished months in place.
WITH numbered AS (
    SELECT provider, trip_month, fare_amount,
           row_number() OVER (PARTITION BY provider, pickup_datetime, dropoff_datetime, pickup_location_id,
                                           dropoff_location_id, trip_distance, fare_amount) > 1 AS resent,
           feed = 'metered' AND EXISTS (
               FROM records void
               WHERE void.feed = 'metered' AND void.fare_amount < 0 AND void.fare_amount = -trips.fare_amount
                 AND void.pickup_datetime = trips.pickup_datetime AND void.dropoff_datetime = trips.dropoff_datetime
                 AND void.pickup_location_id = trips.pickup_location_id
                 AND void.dropoff_location_id = trips.dropoff_location_id) AS voided
    FROM trips
)
SELECT provider, trip_month, count(*) AS reported_rides, sum(fare_amount) AS reported_revenue,
       count(*) FILTER (resent) AS resent_rides, coalesce(sum(fare_amount) FILTER (resent), 0) AS resent_revenue,
       count(*) FILTER (voided AND NOT resent) AS voided_rides,
       coalesce(sum(fare_amount) FILTER (voided AND NOT resent), 0) AS voided_revenue,
       count(*) FILTER (NOT voided AND NOT resent) AS net_rides,
       coalesce(sum(fare_amount) FILTER (NOT voided AND NOT resent), 0) AS net_revenue
FROM numbered
GROUP BY ALL
