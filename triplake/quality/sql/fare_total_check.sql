WITH bills AS (
    SELECT vendorid, payment_type,
           [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount, -improvement_surcharge,
            -congestion_surcharge, -airport_fee] AS amounts,
           CASE WHEN total_amount IS NOT NULL AND list_max([abs(a) FOR a IN amounts]) <= 1e9
                THEN list_sum([100 * round(TRY_CAST(a::VARCHAR AS DECIMAL(38, 20)), 2) FOR a IN amounts]) END AS gap
    FROM metered_trips
)
SELECT vendorid, payment_type, count(*) AS row_count, count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM bills
GROUP BY ALL
