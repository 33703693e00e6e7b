-- Trips per fleet for every observed pickup hour.
SELECT
    CAST(hour(pu_timestamp) AS INTEGER) AS hour_of_day,
    CAST(coalesce(sum(fact_rows) FILTER (taxi_type = 'yellow'), 0) AS BIGINT) AS yellow_taxi_trips,
    CAST(coalesce(sum(fact_rows) FILTER (taxi_type = 'green'), 0) AS BIGINT) AS green_taxi_trips
FROM located_trips
GROUP BY ALL
ORDER BY ALL
