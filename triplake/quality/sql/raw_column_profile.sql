WITH described AS (
    SELECT 'metered' AS feed, * FROM (
        SELECT file_month,
               {kind: typeof(COLUMNS(* EXCLUDE (file_month))), text: COLUMNS(* EXCLUDE (file_month))::VARCHAR}
        FROM metered_trips
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
    UNION ALL BY NAME
    SELECT 'app' AS feed, * FROM (
        SELECT file_month,
               {kind: typeof(COLUMNS(* EXCLUDE (file_month))), text: COLUMNS(* EXCLUDE (file_month))::VARCHAR}
        FROM app_trips
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
), cells AS (
    SELECT *, CASE WHEN cell.kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN cell.text::DOUBLE END AS number
    FROM described
)
SELECT feed, file_month, column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
       count(DISTINCT if(number = 0, '0', cell.text)) AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM cells
GROUP BY ALL
