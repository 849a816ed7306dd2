-- The peak is reached at some trip's start within the hour, so every such moment is tried.
WITH pieces AS (
    SELECT provider, hour_start, greatest(pickup_second, hour_start) AS began,
           least(dropoff_second, hour_start + INTERVAL 1 HOUR) AS ended
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_second), dropoff_second, INTERVAL 1 HOUR)) AS hour_start
        FROM trips
    )
), levels AS (
    SELECT provider, hour_start, moment, count(*) AS level
    FROM (SELECT DISTINCT provider, hour_start, began AS moment FROM pieces) JOIN pieces USING (provider, hour_start)
    WHERE began <= moment AND moment < ended
    GROUP BY ALL
), peaks AS (
    SELECT provider, hour_start, max(level) AS peak_concurrent FROM levels GROUP BY ALL
)
SELECT provider, hour_start, count(*) AS active_trips,
       sum(date_diff('second', began, ended))::BIGINT AS occupied_seconds, peak_concurrent
FROM pieces JOIN peaks USING (provider, hour_start)
GROUP BY ALL
