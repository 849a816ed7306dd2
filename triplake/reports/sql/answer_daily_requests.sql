WITH asked AS (
    SELECT DISTINCT request_id, nullif(provider, '') AS wanted,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date >= '0001'
                THEN TRY_CAST(start_date AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND end_date >= '0001'
                THEN TRY_CAST(end_date AS DATE) END AS last_day,
           (coalesce(start_date, '') = '' OR first_day IS NOT NULL)
               AND (coalesce(end_date, '') = '' OR last_day IS NOT NULL) AS is_ok
    FROM report_requests
    WHERE report_name = 'rides-per-day'
), daily AS (
    SELECT trip_date, provider, count(*) AS rides, sum(fare_amount) AS revenue FROM trips GROUP BY ALL
)
SELECT request_id, CASE WHEN is_ok THEN 'ok' ELSE 'bad_date' END AS status,
       CASE WHEN is_ok THEN count(rides) END AS result_rows,
       CASE WHEN is_ok THEN coalesce(sum(rides), 0)::BIGINT END AS total_rides,
       CASE WHEN is_ok THEN coalesce(sum(revenue), 0) END AS total_revenue
FROM asked
LEFT JOIN daily ON provider = coalesce(wanted, provider)
               AND trip_date BETWEEN coalesce(first_day, trip_date) AND coalesce(last_day, trip_date)
GROUP BY request_id, is_ok
