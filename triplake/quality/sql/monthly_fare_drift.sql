WITH shares AS (
    SELECT provider, trip_month, edge, count(*) AS trips,
           (count(*) FILTER (fare_amount >= edge AND (edge = 100 OR fare_amount < edge + 5)) + 0.5::DOUBLE)
               / (count(*) + 10.5::DOUBLE) AS share
    FROM (SELECT *, unnest(range(0, 101, 5)) AS edge FROM trips)
    GROUP BY provider, trip_month, edge
)
SELECT later.provider, later.trip_month, later.trips, earlier.trips AS previous_trips,
       sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS stability_index
FROM shares later
JOIN shares earlier ON earlier.provider = later.provider AND earlier.edge = later.edge
                   AND earlier.trip_month + INTERVAL 1 MONTH = later.trip_month
GROUP BY ALL
