SELECT provider, lag(pickup_second) OVER (PARTITION BY provider ORDER BY pickup_second) AS gap_start,
       pickup_second AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM trips
QUALIFY gap_seconds > 3600
