WITH requests AS (
    SELECT *, 'shared' AS service, coalesce(shared_match_flag, '') = 'Y' AS was_provided
    FROM trips WHERE shared_request_flag = 'Y'
    UNION ALL
    SELECT *, 'wheelchair', coalesce(wav_match_flag, '') = 'Y' FROM trips WHERE wav_request_flag = 'Y'
    UNION ALL
    SELECT *, 'standard', true FROM trips
    WHERE feed = 'app' AND 'Y' NOT IN (coalesce(shared_request_flag, ''), coalesce(wav_request_flag, ''))
), groups AS (
    SELECT provider, service, was_provided, count(*) AS rides,
           list_sort(list(date_diff('second', date_trunc('second', request_datetime), pickup_second))
                     FILTER (date_trunc('second', request_datetime) <= pickup_second)) AS waits
    FROM requests
    GROUP BY ALL
)
SELECT provider, service, was_provided, rides, coalesce(len(waits), 0) AS known_waits,
       list_avg(waits) AS avg_wait_seconds, waits[(len(waits) + 1) // 2] AS median_wait_seconds,
       waits[(9 * len(waits) + 9) // 10] AS p90_wait_seconds,
       rides / sum(rides) OVER (PARTITION BY provider, service) AS share_of_requests
FROM groups
