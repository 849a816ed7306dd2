WITH old AS (
    SELECT * FROM metered_trips WHERE file_month IN (SELECT file_month FROM metered_restated)
), changed AS (
    SELECT -1 AS sign, record FROM (FROM old EXCEPT ALL FROM metered_restated) AS record
    UNION ALL
    SELECT 1, record FROM (FROM metered_restated EXCEPT ALL FROM old) AS record
), keyed AS (
    SELECT sign, record, record.file_month,
           dense_rank() OVER (ORDER BY record.file_month, record.tpep_pickup_datetime,
                                       record.tpep_dropoff_datetime, record.pulocationid) AS trip,
           EXISTS (FROM (FROM old INTERSECT FROM metered_restated) AS kept
                   WHERE kept IS NOT DISTINCT FROM record) AS in_both_files
    FROM changed
), cells AS (
    FROM (SELECT trip, COLUMNS(* EXCLUDE (trip))::VARCHAR FROM (SELECT trip, record.* FROM keyed))
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (trip))))
), differences AS (
    SELECT trip, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT trip, name FROM cells GROUP BY ALL HAVING count(DISTINCT [text]) > 1)
    GROUP BY trip
), kinds AS (
    SELECT trip, count(DISTINCT record) AS versions,
           CASE WHEN bool_and(in_both_files) THEN 'repeated' WHEN max(sign) < 0 THEN 'withdrawn'
                WHEN min(sign) > 0 THEN 'added' WHEN versions = 2 THEN 'corrected' ELSE 'unclear' END AS change
    FROM keyed GROUP BY trip
)
SELECT file_month, change, CASE WHEN change = 'corrected' THEN names END AS changed_columns,
       count(DISTINCT trip) AS trips,
       count(*) FILTER (sign < 0) AS rows_removed, count(*) FILTER (sign > 0) AS rows_added,
       round(sum(sign * coalesce(record.fare_amount, 0))::DECIMAL(28, 8), 2)::DOUBLE AS fare_change
FROM keyed JOIN kinds USING (trip) LEFT JOIN differences USING (trip)
GROUP BY ALL
