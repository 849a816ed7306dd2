SELECT provider, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, fare_amount, tip_amount, passenger_count,
       pickup_hour, pickup_day_of_week, trip_duration_minutes, speed_mph
FROM trips
