-- Trips and mean fare per fleet and distance band.
SELECT taxi_type,
       CASE WHEN (CAST(trip_distance_in_miles AS VARCHAR) IN ('nan', '-nan')) THEN 'NaN' WHEN trip_distance_in_miles < 1 THEN '0-1'
            WHEN trip_distance_in_miles < 2 THEN '1-2' WHEN trip_distance_in_miles < 5 THEN '2-5'
            WHEN trip_distance_in_miles < 10 THEN '5-10' WHEN trip_distance_in_miles < 20 THEN '10-20'
            WHEN trip_distance_in_miles < 50 THEN '20-50' ELSE '50+' END AS band,
       CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare
FROM filtered_trips GROUP BY ALL
