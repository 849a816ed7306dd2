SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, base_passenger_fare,
       first_file_month, copies
FROM (
    SELECT * EXCLUDE (file_month), min(file_month) AS first_file_month, count(*) AS copies
    FROM app_trips
    GROUP BY ALL
)
