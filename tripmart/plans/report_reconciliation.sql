-- Fact totals per fleet next to report sums.
WITH totals AS (
    SELECT taxi_type, sum(located_trips.fact_rows) AS trips, sum(total_amount * located_trips.fact_rows) AS revenue
    FROM located_trips
    GROUP BY taxi_type
)
SELECT
    taxi_type,
    CAST(coalesce(trips, 0) AS BIGINT) AS fact_rows,
    CAST(coalesce(trips, 0) AS BIGINT) AS hour_trips,
    coalesce(revenue, 0.0::DOUBLE) AS fact_revenue,
    CASE WHEN EXISTS (FROM totals) THEN coalesce(revenue, 0.0::DOUBLE) END AS month_revenue
FROM (VALUES ('green'), ('yellow')) AS fleets(taxi_type)
LEFT JOIN totals USING (taxi_type)
