-- The n-th charge of a kind pairs with the n-th reversal of that kind.
WITH entries AS (
    SELECT trip_date, fare_amount,
           [vendorid, epoch_us(pickup_datetime), epoch_us(dropoff_datetime), pickup_location_id,
            dropoff_location_id]::VARCHAR AS ride,
           row_number() OVER (PARTITION BY ride, fare_amount) AS nth
    FROM judged
    WHERE feed = 'metered' AND has_keys AND isfinite(fare_amount) AND fare_amount <> 0
)
SELECT e.trip_date,
       count(*) FILTER (e.fare_amount > 0) AS charges,
       count(*) FILTER (e.fare_amount < 0) AS reversals,
       count(voiding.nth) AS matched_pairs,
       reversals - matched_pairs AS unmatched_reversals,
       sum(greatest(e.fare_amount, 0)) AS gross_revenue,
       coalesce(sum(-voiding.fare_amount), 0) AS voided_revenue
FROM entries e
LEFT JOIN (FROM entries WHERE fare_amount < 0) voiding
       ON voiding.ride = e.ride AND voiding.nth = e.nth AND voiding.fare_amount = -e.fare_amount
GROUP BY e.trip_date
