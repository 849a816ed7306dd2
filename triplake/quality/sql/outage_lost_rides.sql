WITH counts AS (
    SELECT provider, feed, date_trunc('hour', pickup_datetime) AS hour, count(*) AS rides FROM trips GROUP BY ALL
), providers AS (
    SELECT provider, feed, avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare FROM trips GROUP BY ALL
), calendar AS (
    SELECT hour, feeds, count(*) FILTER (hour > previous + INTERVAL 24 HOUR) OVER (ORDER BY hour) AS era
    FROM (SELECT hour, list(feed) AS feeds, lag(hour) OVER (ORDER BY hour) AS previous FROM counts GROUP BY hour)
), hours AS (
    SELECT provider, hour, mean_fare, coalesce(rides, 0) AS rides, list_contains(feeds, feed) AS feed_is_up,
           max(hour) FILTER (counts.rides > 0) OVER (PARTITION BY provider, era ORDER BY hour) AS last_seen,
           hour > max(hour) FILTER (counts.rides > 0) OVER (PARTITION BY provider, era) AS is_open_ended
    FROM calendar CROSS JOIN providers LEFT JOIN counts USING (provider, feed, hour)
    QUALIFY last_seen IS NOT NULL
), pairs AS (
    SELECT own.*, rival.provider AS rival, rival.rides AS rival_rides, rival.feed_is_up AS rival_reports,
           rival.last_seen AS rival_last_seen
    FROM hours own JOIN hours rival ON own.hour = rival.hour AND own.provider != rival.provider
    WHERE NOT rival.is_open_ended
), first_ratios AS (
    SELECT provider, rival, sum(rival_rides) / nullif(sum(rides), 0) AS ratio
    FROM pairs WHERE NOT is_open_ended GROUP BY ALL
), suspected AS (
    SELECT provider, last_seen
    FROM (SELECT provider, last_seen, hour, sum(rival_rides) * ln(1 + 1 / sum(ratio)) AS surprise
          FROM pairs JOIN first_ratios USING (provider, rival)
          WHERE rides = 0 AND rival_reports AND ratio > 0 GROUP BY ALL)
    GROUP BY ALL HAVING sum(surprise) > ln(1e3)
), sound_rivals AS (
    SELECT *, rides = 0 AND (provider, last_seen) IN (SELECT (provider, last_seen) FROM suspected) AS is_down
    FROM pairs
    WHERE rival_rides > 0 OR (rival, rival_last_seen) NOT IN (SELECT (provider, last_seen) FROM suspected)
), ratios AS (
    SELECT provider, rival, sum(rival_rides) / nullif(sum(rides), 0) AS ratio
    FROM sound_rivals WHERE NOT is_open_ended AND NOT is_down GROUP BY ALL
), silent_hours AS (
    SELECT provider, last_seen, hour, mean_fare, is_open_ended, sum(rival_rides) AS seen, sum(ratio) AS rivals_per_ride
    FROM sound_rivals JOIN ratios USING (provider, rival)
    WHERE rides = 0 AND rival_reports AND ratio > 0 GROUP BY ALL
)
SELECT provider, min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, sum(seen)::BIGINT AS rival_rides,
       sum(seen / rivals_per_ride) AS lost_rides, lost_rides * mean_fare AS lost_revenue, is_open_ended
FROM silent_hours
GROUP BY provider, last_seen, mean_fare, is_open_ended
HAVING sum(seen * ln(1 + 1 / rivals_per_ride)) > ln(1e6)
