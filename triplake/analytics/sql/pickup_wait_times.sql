WITH groups AS (
    SELECT provider, borough, pickup_hour, count(*) AS rides,
           list_sort(list(date_diff('second', date_trunc('second', request_datetime), pickup_second))
                     FILTER (date_trunc('second', request_datetime) <= pickup_second)) AS waits
    FROM trips LEFT JOIN zones ON locationid = pickup_location_id
    WHERE feed = 'app'
    GROUP BY ALL
)
SELECT provider, borough, pickup_hour, rides, coalesce(len(waits), 0) AS known_waits,
       list_avg(waits) AS avg_wait_seconds, waits[(len(waits) + 1) // 2] AS median_wait_seconds,
       waits[(9 * len(waits) + 9) // 10] AS p90_wait_seconds
FROM groups
