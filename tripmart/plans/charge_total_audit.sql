-- Totals next to the sum of their charges, in whole cents.
WITH amounts AS (
    SELECT taxi_type, total_amount,
           [fare_amount, misc_charges, mta_tax, improvement_surcharge, tip_amount, tolls_amount, congestion_surcharge, airport_fee] AS charges
    FROM filtered_trips
)
SELECT taxi_type,
       CASE WHEN len(list_filter(list_append(charges, total_amount), lambda x: CAST(x AS VARCHAR) IN ('nan', 'inf', '-inf'))) = 0
            THEN CAST(round(total_amount * 100) AS BIGINT) - coalesce(list_sum([CAST(round(x * 100) AS BIGINT) for x in charges if CAST(x AS VARCHAR) NOT IN ('nan', 'inf', '-inf')]), 0)
       END AS difference_cents,
       count(*) AS trips, sum(total_amount) AS revenue
FROM amounts GROUP BY ALL
