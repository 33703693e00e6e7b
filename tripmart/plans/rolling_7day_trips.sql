-- Daily trips with trailing seven-day totals.
SELECT taxi_type, pickup_date, trips,
       CAST(sum(trips) OVER w AS BIGINT) AS trips_7d, sum(revenue) OVER w AS revenue_7d
FROM (
    SELECT taxi_type, CAST(pu_timestamp AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
    FROM filtered_trips GROUP BY ALL
)
WINDOW w AS (PARTITION BY taxi_type ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
