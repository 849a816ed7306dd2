WITH converted AS (
    SELECT * REPLACE (
               CASE WHEN passenger_count = trunc(passenger_count) THEN try_cast(passenger_count AS BIGINT) END AS passenger_count,
               CASE WHEN ratecodeid = trunc(ratecodeid) THEN try_cast(ratecodeid AS BIGINT) END AS ratecodeid),
           passenger_count IS NOT NULL AS had_passengers, ratecodeid IS NOT NULL AS had_rate
    FROM metered_incoming
), incoming AS (
    SELECT * EXCLUDE (meter_software, had_passengers, had_rate),
           nullif(concat_ws(',', CASE WHEN had_passengers AND passenger_count IS NULL THEN 'passenger_count' END,
                                 CASE WHEN had_rate AND ratecodeid IS NULL THEN 'ratecodeid' END), '') AS lost_columns
    FROM converted
)
FROM metered_trips UNION ALL BY NAME FROM incoming
