-- Average speed per fleet and pickup hour.
SELECT taxi_type, CAST(hour(pu_timestamp) AS INTEGER) AS pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_distance_in_miles) AS total_miles, sum(trip_duration_seconds / 3600.0) AS total_hours,
       sum(trip_distance_in_miles) / sum(trip_duration_seconds / 3600.0) AS mph
FROM filtered_trips WHERE NOT (CAST(trip_distance_in_miles AS VARCHAR) IN ('nan', '-nan')) GROUP BY ALL
