-- Fact trips between boroughs per fleet.
SELECT taxi_type, here.Borough AS pickup_borough, there.Borough AS dropoff_borough,
       CAST(sum(fact_rows) AS BIGINT) AS trips, sum(total_amount * fact_rows) AS revenue
FROM located_trips, zones AS here, zones AS there
WHERE here.LocationID = pu_location_id AND there.LocationID = do_location_id
GROUP BY ALL
