-- Distance is regressed out of both fare and minutes first, which leaves a fit in one variable.
WITH partialled AS (
    SELECT provider, trip_month, fare_amount AS fare, trip_distance AS miles, trip_duration_minutes AS minutes,
           fare - miles * regr_slope(fare, miles) OVER provider_month AS own_fare,
           minutes - miles * regr_slope(minutes, miles) OVER provider_month AS own_minutes
    FROM trips
    WHERE isfinite(fare_amount)
    WINDOW provider_month AS (PARTITION BY provider, trip_month)
), timed AS (
    SELECT *, regr_slope(own_fare, own_minutes) OVER (PARTITION BY provider, trip_month) AS minute_price
    FROM partialled
), fits AS (
    SELECT provider, trip_month, count(*) AS rides,
           count(DISTINCT miles) > 1 AND count(DISTINCT minutes) > 1 AND 1 - corr(miles, minutes) ** 2 > 1e-12
               AS is_unique,
           regr_intercept(fare - minute_price * minutes, miles) AS base,
           regr_slope(fare - minute_price * minutes, miles) AS mile_price,
           any_value(minute_price) AS time_price,
           sqrt(covar_pop(own_fare - minute_price * own_minutes, own_fare - minute_price * own_minutes)) AS error
    FROM timed
    GROUP BY ALL
)
SELECT provider, trip_month, rides, if(is_unique, base, NULL) AS base_fare,
       if(is_unique, mile_price, NULL) AS per_mile, if(is_unique, time_price, NULL) AS per_minute,
       if(is_unique, error, NULL) AS rmse
FROM fits
WHERE rides >= 10
