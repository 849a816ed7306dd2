SELECT feed, file_month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       trip_distance, fare_amount, passenger_count,
       concat_ws(',', if(has_keys, NULL, 'null_keys'), if(has_distance, NULL, 'distance'),
                 if(has_fare, NULL, 'fare'), if(has_passengers, NULL, 'passengers'),
                 if(has_duration, NULL, 'duration'), if(has_speed, NULL, 'speed')) AS broken_rules
FROM judged
WHERE broken_rules <> ''
