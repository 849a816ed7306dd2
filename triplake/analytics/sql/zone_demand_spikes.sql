WITH hours AS (
    SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups
    FROM trips
    GROUP BY ALL
), baselines AS (
    SELECT pickup_location_id, hour_start + to_days(days_later) AS hour_start, sum(pickups) / 4 AS mean
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS days_later FROM hours)
    GROUP BY 1, 2
)
SELECT pickup_location_id, hour_start, pickups, coalesce(mean, 0) AS baseline,
       (pickups - baseline) / sqrt(baseline + 1) AS score
FROM hours LEFT JOIN baselines USING (pickup_location_id, hour_start)
WHERE hour_start >= (SELECT min(file_month) + 28 FROM records) AND score >= 3 AND pickups >= 2 * baseline
