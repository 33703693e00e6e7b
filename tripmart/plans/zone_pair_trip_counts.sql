-- Trips, fares and distance per fleet and zone pair.
SELECT taxi_type, pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips,
       avg(fare_amount) AS avg_fare, avg(trip_distance_in_miles) AS avg_distance,
       avg(trip_duration_seconds) AS avg_duration_seconds
FROM filtered_trips GROUP BY ALL
