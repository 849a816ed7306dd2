WITH offers AS (
    SELECT pickup_location_id, dropoff_location_id, pickup_datetime, min(fare_amount) AS fare
    FROM trips
    WHERE feed = 'app'
    GROUP BY ALL
)
SELECT cab.pickup_datetime, cab.pickup_location_id, cab.dropoff_location_id, cab.fare_amount AS metered_fare,
       if(offer.pickup_datetime >= cab.pickup_datetime - INTERVAL 24 HOURS, offer.pickup_datetime, NULL)
           AS app_pickup_datetime,
       if(app_pickup_datetime IS NULL, NULL, offer.fare) AS app_fare,
       metered_fare / app_fare AS fare_ratio
FROM (FROM trips WHERE feed = 'metered') cab
ASOF LEFT JOIN offers offer
    ON cab.pickup_location_id = offer.pickup_location_id AND cab.dropoff_location_id = offer.dropoff_location_id
   AND cab.pickup_datetime >= offer.pickup_datetime
