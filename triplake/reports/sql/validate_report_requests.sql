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
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN provider_text END AS provider_filter,
       CASE WHEN status = 'ok' THEN first_day END AS date_from,
       CASE WHEN status = 'ok' THEN last_day END AS date_to,
       CASE WHEN status = 'ok' THEN row_count END AS limit_rows
FROM parsed
