WITH tidied AS (
    SELECT provider, fare_amount, upper(trim(dispatching_base_num, ' ')) AS base,
           CASE upper(trim(hvfhs_license_num, ' ')) WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
                WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' END AS by_licence
    FROM trips WHERE feed = 'app'
), owners AS (
    SELECT base, provider AS by_base FROM tidied
    WHERE provider != 'other' AND regexp_full_match(base, 'B[0-9]{5}')
    GROUP BY base, provider
    QUALIFY count(*) >= 0.95 * sum(count(*)) OVER (PARTITION BY base)
)
SELECT coalesce(by_licence, by_base, 'other') AS likely_provider,
       CASE WHEN by_licence IS NOT NULL THEN 'licence' WHEN by_base IS NOT NULL THEN 'base' ELSE 'none' END AS evidence,
       count(*) AS rides, sum(fare_amount) AS revenue
FROM tidied LEFT JOIN owners USING (base)
WHERE provider = 'other'
GROUP BY ALL
