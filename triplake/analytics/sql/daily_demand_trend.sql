WITH daily AS (
    SELECT provider, trip_date, trip_month, count(*) AS rides, sum(fare_amount) AS revenue FROM trips GROUP BY ALL
)
SELECT d.provider, d.trip_date, d.rides,
       sum(past.rides) FILTER (d.trip_date - past.trip_date < 7) / 7 AS rides_7d_avg,
       coalesce(max(past.rides) FILTER (d.trip_date - past.trip_date = 7), 0) AS rides_week_before,
       d.rides / nullif(rides_week_before, 0) AS week_ratio,
       sum(past.revenue) FILTER (past.trip_month = d.trip_month) AS revenue_month_to_date
FROM daily d JOIN daily past ON past.provider = d.provider AND past.trip_date <= d.trip_date
GROUP BY d.provider, d.trip_date, d.rides
