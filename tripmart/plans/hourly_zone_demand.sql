-- Trips per fleet, pickup zone, date and hour.
SELECT taxi_type, pu_location_id, CAST(pu_timestamp AS DATE) AS pickup_date, CAST(hour(pu_timestamp) AS INTEGER) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM filtered_trips GROUP BY ALL
