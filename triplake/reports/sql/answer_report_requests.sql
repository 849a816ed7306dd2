WITH taken AS (
    SELECT DISTINCT request_id, report_name,
           CASE WHEN report_name IN ('rides-per-day', 'rides-per-hour', 'top-routes', 'day-of-week')
                THEN nullif(provider, '') END AS provider_text,
           nullif(CASE report_name WHEN 'rides-per-day' THEN start_date WHEN 'rides-per-hour' THEN on_date END, '')
               AS from_text,
           nullif(CASE report_name WHEN 'rides-per-day' THEN end_date WHEN 'rides-per-hour' THEN on_date END, '')
               AS to_text,
           CASE WHEN report_name = 'top-routes' THEN coalesce(row_limit, '20') END AS limit_text
    FROM report_requests
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(from_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND from_text >= '0001'
                THEN TRY_CAST(from_text AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(to_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND to_text >= '0001'
                THEN TRY_CAST(to_text AS DATE) END AS last_day,
           CASE WHEN regexp_full_match(limit_text, '0*[0-9]{1,3}') THEN right(limit_text, 3)::INTEGER END AS row_count,
           CASE WHEN report_name NOT IN ('rides-per-day', 'rides-per-hour', 'provider-summary', 'uber-vs-lyft',
                                         'top-routes', 'day-of-week') THEN 'unknown_report'
                WHEN from_text IS NOT NULL AND first_day IS NULL THEN 'bad_date'
                WHEN to_text IS NOT NULL AND last_day IS NULL THEN 'bad_date'
                WHEN limit_text IS NOT NULL AND coalesce(row_count, 0) NOT BETWEEN 1 AND 200 THEN 'bad_limit'
                ELSE 'ok' END AS status
    FROM taken
), hours AS (
    SELECT provider, trip_date, pickup_day_of_week, pickup_hour, count(*) AS rides FROM trips GROUP BY ALL
), routes AS (
    SELECT provider, count(*) AS rides,
           row_number() OVER (ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id, provider) AS place
    FROM trips
    GROUP BY provider, pickup_location_id, dropoff_location_id
    QUALIFY place <= 500
), result_rows AS (
    SELECT request_id, sum(rides) AS rides
    FROM parsed
    JOIN hours ON provider = coalesce(provider_text, provider)
              AND trip_date BETWEEN coalesce(first_day, trip_date) AND coalesce(last_day, trip_date)
    WHERE report_name <> 'top-routes' AND (report_name <> 'uber-vs-lyft' OR provider IN ('uber', 'lyft'))
    GROUP BY request_id, provider,
             CASE report_name WHEN 'rides-per-day' THEN trip_date::VARCHAR
                              WHEN 'rides-per-hour' THEN pickup_hour::VARCHAR
                              WHEN 'day-of-week' THEN pickup_day_of_week::VARCHAR END
    UNION ALL
    SELECT request_id, rides
    FROM parsed JOIN routes ON provider = coalesce(provider_text, provider)
    WHERE report_name = 'top-routes'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) <= row_count
)
SELECT request_id, if(parsed.status = 'unknown_report', NULL, parsed.report_name) AS report_name,
       if(is_missing, 'not_found', parsed.status) AS status,
       if(parsed.status = 'ok' AND NOT is_missing, found_rows, NULL) AS result_rows,
       if(parsed.status = 'ok' AND NOT is_missing, found_rides, NULL) AS total_rides
FROM parsed
JOIN (
    SELECT request_id, count(rides) AS found_rows, coalesce(sum(rides), 0)::BIGINT AS found_rides,
           report_name = 'uber-vs-lyft' AND count(rides) = 0 AS is_missing
    FROM parsed LEFT JOIN result_rows USING (request_id)
    GROUP BY request_id, report_name
) USING (request_id)
