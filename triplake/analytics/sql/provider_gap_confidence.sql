WITH parts AS (
    SELECT provider, trip_date, figure, above, below
    FROM trips, LATERAL (VALUES
        ('avg_fare', fare_amount, 1),
        ('fare_per_mile', fare_amount, trip_distance),
        ('tip_rate_pct', 100 * tip_amount, fare_amount),
        ('minutes_per_mile', trip_duration_minutes, trip_distance)
    ) AS figures (figure, above, below)
    WHERE provider IN ('uber', 'lyft')
), ratios AS (
    SELECT provider, figure, sum(above) / sum(below) AS ratio, sum(below) AS all_below FROM parts GROUP BY ALL
), errors AS (
    SELECT figure, count(*) AS days, stddev_samp(pull) * sqrt(days) AS standard_error
    FROM (SELECT figure, trip_date, sum(if(provider = 'uber', 1, -1) * (above - ratio * below) / all_below) AS pull
          FROM parts JOIN ratios USING (provider, figure) GROUP BY ALL)
    GROUP BY figure
)
SELECT figure, days, uber.ratio AS uber_value, lyft.ratio AS lyft_value, uber_value - lyft_value AS difference,
       standard_error, difference - 1.959963984540054 * standard_error AS lower_bound,
       difference + 1.959963984540054 * standard_error AS upper_bound,
       abs(difference) > 1.959963984540054 * standard_error AS is_significant
FROM errors JOIN ratios AS uber USING (figure) JOIN ratios AS lyft USING (figure)
WHERE uber.provider = 'uber' AND lyft.provider = 'lyft'
