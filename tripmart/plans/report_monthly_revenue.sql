-- Revenue per fleet by pickup year and month.
SELECT
    CAST(year(pu_timestamp) AS INTEGER) AS revenue_year,
    CAST(month(pu_timestamp) AS INTEGER) AS revenue_month,
    coalesce(sum(total_amount * fact_rows) FILTER (taxi_type = 'yellow'), 0.0::DOUBLE) AS yellow_taxi_revenue,
    coalesce(sum(total_amount * fact_rows) FILTER (taxi_type = 'green'), 0.0::DOUBLE) AS green_taxi_revenue
FROM located_trips
GROUP BY ALL
ORDER BY ALL
