WITH verdicts AS (
    SELECT feed, file_month,
           [has_keys, has_distance, has_fare, has_passengers, has_duration, has_speed] AS passed,
           unnest(['null_keys', 'distance', 'fare', 'passengers', 'duration', 'speed']) AS rule_name,
           unnest([1, 2, 3, 4, 5, 6]) AS place
    FROM judged
)
SELECT feed, file_month, rule_name, count(*) AS raw_rows,
       count(*) FILTER (NOT passed[place]) AS broken_rows,
       count(*) FILTER (list_position(passed, false) = place) AS first_broken_rows,
       count(*) FILTER (NOT list_contains(passed[1:place], false)) AS remaining_rows
FROM verdicts
WHERE feed = 'metered' OR rule_name <> 'passengers'
GROUP BY ALL
