WITH shapes AS (
    SELECT *,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$' AS time_shape,
           '^[0-9]{1,18}$' AS zone_shape,
           '^-?[0-9]+([.][0-9]+)?$' AS number_shape
    FROM app_backfill
), parsed AS (
    SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
                WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' ELSE 'other' END AS provider,
           TRY_CAST(regexp_extract(trim(pickup_datetime, ' '), time_shape) AS TIMESTAMP) AS pickup_datetime,
           TRY_CAST(regexp_extract(trim(dropoff_datetime, ' '), time_shape) AS TIMESTAMP) AS dropoff_datetime,
           TRY_CAST(regexp_extract(trim(pulocationid, ' '), zone_shape) AS BIGINT) AS pickup_location_id,
           TRY_CAST(regexp_extract(trim(dolocationid, ' '), zone_shape) AS BIGINT) AS dropoff_location_id,
           TRY_CAST(regexp_extract(trim(trip_miles, ' '), number_shape) AS DOUBLE) AS trip_distance,
           TRY_CAST(regexp_extract(trim(base_passenger_fare, ' '), number_shape) AS DOUBLE) AS fare_amount,
           coalesce(TRY_CAST(regexp_extract(trim(tips, ' '), number_shape) AS DOUBLE), 0) AS tip_amount,
           NULL::BIGINT AS passenger_count
    FROM shapes
)
SELECT *,
       hour(pickup_datetime)::INTEGER AS pickup_hour,
       (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
       date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS trip_duration_minutes,
       trip_distance / (trip_duration_minutes / 60 + 0.001) AS speed_mph
FROM parsed
WHERE year(pickup_datetime) >= 1 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
  AND trip_distance > 0 AND fare_amount > 0 AND trip_duration_minutes BETWEEN 1 AND 300 AND speed_mph < 100
