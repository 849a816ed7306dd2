SELECT provider, payment_type, count(*) AS rides, count(*) - count(recorded_tip) AS unrecorded_tips,
       count(*) FILTER (tip_amount > 0) / nullif(count(tip_amount), 0) AS tipped_share,
       avg(tip_amount) AS avg_tip,
       100 * sum(tip_amount) / sum(fare_amount) FILTER (tip_amount IS NOT NULL) AS tip_rate_pct
FROM trips
GROUP BY ALL
