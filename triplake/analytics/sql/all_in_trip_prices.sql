WITH months AS (
    SELECT provider, trip_month, count(*) AS rides, sum(fare_amount) AS fares, coalesce(sum(tip_amount), 0) AS tips,
           sum(list_sum([0, tolls, tolls_amount])) AS tolls,
           sum(list_sum([0, mta_tax, improvement_surcharge, sales_tax, bcf])) AS taxes,
           sum(list_sum([0, extra, congestion_surcharge, airport_fee])) AS surcharges,
           sum(total_amount) AS total_charged, sum(trip_distance) AS miles
    FROM trips
    GROUP BY ALL
)
SELECT * EXCLUDE (miles), fares + tips + tolls + taxes + surcharges AS total_itemised,
       fares / nullif(total_itemised, 0) AS fare_share, total_itemised / miles AS paid_per_mile
FROM months
