-- Shared by all checks: `records` is every raw row under common names, `judged` adds the verdict of each
-- cleaning rule, and `trips` keeps the rows that pass them all.
WITH records AS (
    SELECT 'metered' AS feed, file_month, 'yellow' AS provider,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           trip_distance, fare_amount, tip_amount, tip_amount AS recorded_tip, passenger_count,
           vendorid, payment_type, tolls_amount, mta_tax, improvement_surcharge, extra,
           congestion_surcharge, airport_fee, total_amount
    FROM metered_trips
    UNION ALL BY NAME
    SELECT 'app' AS feed, file_month,
           CASE hvfhs_license_num WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
                WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' ELSE 'other' END AS provider,
           pickup_datetime, dropoff_datetime,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           trip_miles AS trip_distance, base_passenger_fare AS fare_amount,
           coalesce(tips, 0) AS tip_amount, tips AS recorded_tip,
           request_datetime, driver_pay, tolls, sales_tax, bcf, congestion_surcharge, airport_fee,
           shared_request_flag, shared_match_flag, wav_request_flag, wav_match_flag,
           hvfhs_license_num, dispatching_base_num
    FROM app_trips
), measured AS (
    SELECT *,
           pickup_datetime::DATE AS trip_date,
           date_trunc('month', pickup_datetime)::DATE AS trip_month,
           hour(pickup_datetime)::INTEGER AS pickup_hour,
           (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
           date_trunc('second', pickup_datetime) AS pickup_second,
           date_trunc('second', dropoff_datetime) AS dropoff_second,
           date_diff('second', pickup_second, dropoff_second) AS trip_seconds,
           trip_seconds / 60 AS trip_duration_minutes,
           trip_distance / (trip_duration_minutes / 60 + 0.001) AS speed_mph
    FROM records
), judged AS (
    SELECT *,
           pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
               AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AS has_keys,
           coalesce(trip_distance > 0, false) AS has_distance,
           coalesce(fare_amount > 0, false) AS has_fare,
           coalesce(feed = 'app' OR passenger_count BETWEEN 1 AND 6, false) AS has_passengers,
           coalesce(trip_seconds BETWEEN 60 AND 18000, false) AS has_duration,
           coalesce(speed_mph < 100, false) AS has_speed,
           has_keys AND has_distance AND has_fare AND has_passengers AND has_duration AND has_speed AS is_clean
    FROM measured
), trips AS (
    SELECT * FROM judged WHERE is_clean
)
