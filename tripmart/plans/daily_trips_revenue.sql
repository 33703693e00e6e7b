-- Daily trips, revenue, distance and duration per fleet.
SELECT taxi_type, CAST(pu_timestamp AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, sum(trip_distance_in_miles) AS distance,
       avg(trip_duration_seconds) AS avg_duration_seconds
FROM filtered_trips GROUP BY ALL
