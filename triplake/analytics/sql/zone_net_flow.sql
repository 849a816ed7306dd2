WITH leaving AS (
    SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n
    FROM trips GROUP BY ALL
), arriving AS (
    SELECT dropoff_location_id AS location_id, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS n
    FROM trips GROUP BY ALL
)
SELECT location_id, hour_start, coalesce(leaving.n, 0) AS pickups, coalesce(arriving.n, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow,
       (sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS net_inflow_today
FROM leaving FULL JOIN arriving USING (location_id, hour_start)
