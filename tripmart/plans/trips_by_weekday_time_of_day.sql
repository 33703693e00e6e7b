-- Trips and duration per fleet, weekday and part of day.
SELECT taxi_type, strftime(CAST(pu_timestamp AS DATE), '%a') AS day_of_week,
       CASE WHEN hour(pu_timestamp) < 6 THEN 'night' WHEN hour(pu_timestamp) < 12 THEN 'morning'
            WHEN hour(pu_timestamp) < 18 THEN 'afternoon' ELSE 'evening' END AS time_of_day,
       CAST(count(*) AS BIGINT) AS trips, avg(trip_duration_seconds) AS avg_duration_seconds, sum(total_amount) AS revenue
FROM filtered_trips GROUP BY ALL
