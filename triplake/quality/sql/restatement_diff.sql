WITH old_rows AS (
    SELECT * FROM metered_trips WHERE file_month IN (SELECT file_month FROM metered_restated)
), changes AS (
    SELECT *, 0 AS change FROM (FROM old_rows INTERSECT ALL FROM metered_restated)
    UNION ALL SELECT *, -1 FROM (FROM old_rows EXCEPT ALL FROM metered_restated)
    UNION ALL SELECT *, 1 FROM (FROM metered_restated EXCEPT ALL FROM old_rows)
), daily AS (
    SELECT file_month, tpep_pickup_datetime::DATE AS trip_date,
           count(*) FILTER (change = 0) AS rows_unchanged,
           count(*) FILTER (change = -1) AS rows_removed,
           count(*) FILTER (change = 1) AS rows_added,
           coalesce(sum(change * fare_amount) FILTER (change <> 0), 0) AS fares
    FROM changes
    GROUP BY ALL
)
SELECT * EXCLUDE (fares), if(isfinite(fares), round(CAST(fares AS DECIMAL(38, 8)), 2)::DOUBLE, fares) AS fare_change
FROM daily
