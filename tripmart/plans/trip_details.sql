-- Valid trips with the texts of each pair of lookup rows of their zones, and labels for codes.
SELECT taxi_type,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END AS vendor,
       pu_timestamp AS pickup_timestamp, do_timestamp AS dropoff_timestamp,
       pu_location_id AS pickup_location_id, here.Borough AS pickup_borough, here.Zone AS pickup_zone, here.service_zone AS pickup_service_zone,
       do_location_id AS dropoff_location_id, there.Borough AS dropoff_borough, there.Zone AS dropoff_zone, there.service_zone AS dropoff_service_zone,
       ['Standard Rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated Fare', 'Group Ride'][ratecode_id] AS ratecode,
       ['Credit', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type] AS payment_desc,
       CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' END AS trip_type,
       trip_duration_seconds, trip_distance_in_miles, passenger_count, fare_amount, misc_charges, mta_tax, improvement_surcharge,
       tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee
FROM filtered_trips, zones AS here, zones AS there
WHERE here.LocationID = pu_location_id AND there.LocationID = do_location_id
