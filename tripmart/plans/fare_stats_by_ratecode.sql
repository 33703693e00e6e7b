-- Fare statistics per fleet and rate code.
SELECT taxi_type, ratecode_id, CAST(count(*) AS BIGINT) AS trips, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total,
       sum(fare_amount) FILTER (WHERE NOT (CAST(trip_distance_in_miles AS VARCHAR) IN ('nan', '-nan')))
         / sum(trip_distance_in_miles) FILTER (WHERE NOT (CAST(trip_distance_in_miles AS VARCHAR) IN ('nan', '-nan'))) AS fare_per_mile
FROM filtered_trips GROUP BY ALL
