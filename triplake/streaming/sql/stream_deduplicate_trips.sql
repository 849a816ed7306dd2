SELECT DISTINCT provider, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, fare_amount
FROM trips
