WITH marked AS (
    SELECT *, date_diff('second', lag(pickup_second) OVER (PARTITION BY pickup_location_id ORDER BY pickup_second),
                        pickup_second) > 600 AS opens
    FROM trips
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pickup_location_id ORDER BY pickup_second) AS spell
    FROM marked
)
SELECT pickup_location_id, min(pickup_second) AS spell_start, max(pickup_second) AS spell_end,
       count(*) AS rides, sum(fare_amount) AS revenue
FROM numbered
GROUP BY pickup_location_id, spell
