WITH entries AS (
    SELECT vendorid, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           abs(fare_amount) AS voided_fare, fare_amount
    FROM judged
    WHERE feed = 'metered' AND has_keys AND isfinite(fare_amount)
)
SELECT * EXCLUDE (fare_amount) FROM entries WHERE fare_amount > 0
INTERSECT
SELECT * EXCLUDE (fare_amount) FROM entries WHERE fare_amount < 0
