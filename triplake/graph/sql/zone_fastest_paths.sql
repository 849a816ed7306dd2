WITH RECURSIVE direct AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination,
           list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS duration
    FROM trips
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY ALL
    HAVING count(*) >= 3
), best (origin, destination, duration, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, duration, 1 FROM direct
    UNION ALL (
        SELECT DISTINCT ON (best.origin, direct.destination)
               best.origin, direct.destination, best.duration + direct.duration, best.legs + 1
        FROM best
        JOIN direct ON direct.origin = best.destination AND direct.destination <> best.origin
        LEFT JOIN recurring.best known ON known.origin = best.origin AND known.destination = direct.destination
        WHERE known.duration IS NULL OR best.duration + direct.duration < known.duration
        ORDER BY 3
    )
)
SELECT origin AS from_location_id, destination AS to_location_id, best.duration AS fastest_seconds, legs,
       direct.duration AS direct_seconds
FROM best LEFT JOIN direct USING (origin, destination)
