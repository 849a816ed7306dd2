WITH files AS (
    SELECT feed, file_month, day(last_day(file_month)) AS days,
           avg((NOT is_clean)::INTEGER) AS rejected_share,
           avg((trip_month != file_month)::INTEGER) FILTER (is_clean) AS stray_share,
           days - count(DISTINCT trip_date) FILTER (is_clean AND trip_month = file_month) AS days_without_trips,
           count(*) FILTER (is_clean AND NOT isfinite(fare_amount)) AS non_finite_fares,
           count(*) FILTER (is_clean) / days AS daily_trips,
           avg(fare_amount) FILTER (is_clean AND isfinite(fare_amount)) AS mean_fare
    FROM judged GROUP BY feed, file_month
)
SELECT now.feed, now.file_month, check_name, figure::DOUBLE AS measured, highest::DOUBLE AS allowed,
       coalesce(figure <= highest, true) AS passed
FROM files AS now
LEFT JOIN files AS before ON before.feed = now.feed AND before.file_month = now.file_month - INTERVAL 1 MONTH,
LATERAL (VALUES
    ('rejected_share', now.rejected_share, 0.2),
    ('stray_share', now.stray_share, 0.02),
    ('days_without_trips', now.days_without_trips, 0),
    ('non_finite_fares', now.non_finite_fares, 0),
    ('daily_trips_change', abs(now.daily_trips / nullif(before.daily_trips, 0) - 1), 0.3),
    ('mean_fare_change', abs(now.mean_fare / before.mean_fare - 1), 0.2)
) AS checks (check_name, figure, highest)
