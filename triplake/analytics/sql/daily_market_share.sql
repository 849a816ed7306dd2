SELECT trip_date, provider, count(*) AS rides,
       100 * count(*) / sum(count(*)) OVER whole_day AS ride_share_pct,
       if(feed = 'app', 100 * count(*) / sum(count(*)) OVER (PARTITION BY trip_date, feed), NULL) AS app_share_pct,
       100 * sum(fare_amount) / sum(sum(fare_amount)) OVER whole_day AS revenue_share_pct
FROM trips
GROUP BY trip_date, provider, feed
WINDOW whole_day AS (PARTITION BY trip_date)
