-- A late trip is older than some accepted one, so the latest accepted pickup is the latest that isn't future.
WITH cutoffs AS (
    SELECT file_month,
           max(max(pickup_datetime) FILTER (trip_date <= last_day(file_month)))
               OVER (ORDER BY file_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 48 HOURS AS cutoff
    FROM trips
    WHERE feed = 'app'
    GROUP BY file_month
)
SELECT file_month,
       CASE WHEN trip_date > last_day(file_month) THEN 'future' WHEN pickup_datetime < cutoff THEN 'late'
            ELSE 'accepted' END AS outcome,
       cutoff, count(*) AS trips, sum(fare_amount) AS revenue
FROM trips JOIN cutoffs USING (file_month)
WHERE feed = 'app'
GROUP BY ALL
