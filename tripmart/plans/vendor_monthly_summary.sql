-- Monthly trips, passengers and revenue per vendor and fleet.
SELECT taxi_type, vendor_id, CAST(year(pu_timestamp) AS INTEGER) AS pickup_year, CAST(month(pu_timestamp) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       sum(total_amount) AS revenue, avg(trip_distance_in_miles) AS avg_distance
FROM filtered_trips GROUP BY ALL
