-- Relations over the raw tables yellow_trips, green_trips and taxi_zones that the other
-- statements read by name. A trip has a fact row for each pair of lookup rows of its zones.
WITH
yellow_scan AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        CAST(trip_distance AS DOUBLE) AS trip_distance,
        CAST(PULocationID AS INTEGER) AS PULocationID,
        CAST(DOLocationID AS INTEGER) AS DOLocationID,
        CAST(round(passenger_count) AS INTEGER) AS passenger_count,
        CAST(round(RatecodeID) AS INTEGER) AS RatecodeID,
        CASE WHEN lower(trim(store_and_fwd_flag)) IN ('t', 'true', 'y', 'yes', '1') THEN true
             WHEN lower(trim(store_and_fwd_flag)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS store_and_fwd_flag,
        CAST(round(payment_type) AS INTEGER) AS payment_type,
        CAST(fare_amount AS DOUBLE) AS fare_amount,
        CAST(extra AS DOUBLE) AS extra,
        CAST(mta_tax AS DOUBLE) AS mta_tax,
        CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
        CAST(tip_amount AS DOUBLE) AS tip_amount,
        CAST(tolls_amount AS DOUBLE) AS tolls_amount,
        CAST(total_amount AS DOUBLE) AS total_amount,
        CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
        CAST(airport_fee AS DOUBLE) AS airport_fee,
        CAST(file_year AS INTEGER) AS file_year,
        CAST(file_month AS INTEGER) AS file_month
    FROM yellow_trips
),
green_scan AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
        CAST(lpep_dropoff_datetime AS TIMESTAMP) AS lpep_dropoff_datetime,
        CAST(trip_distance AS DOUBLE) AS trip_distance,
        CAST(PULocationID AS INTEGER) AS PULocationID,
        CAST(DOLocationID AS INTEGER) AS DOLocationID,
        CAST(round(passenger_count) AS INTEGER) AS passenger_count,
        CAST(round(RatecodeID) AS INTEGER) AS RatecodeID,
        CASE WHEN lower(trim(store_and_fwd_flag)) IN ('t', 'true', 'y', 'yes', '1') THEN true
             WHEN lower(trim(store_and_fwd_flag)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS store_and_fwd_flag,
        CAST(round(payment_type) AS INTEGER) AS payment_type,
        CAST(fare_amount AS DOUBLE) AS fare_amount,
        CAST(extra AS DOUBLE) AS extra,
        CAST(mta_tax AS DOUBLE) AS mta_tax,
        CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
        CAST(tip_amount AS DOUBLE) AS tip_amount,
        CAST(tolls_amount AS DOUBLE) AS tolls_amount,
        CAST(total_amount AS DOUBLE) AS total_amount,
        CAST(round(trip_type) AS INTEGER) AS trip_type,
        CAST(file_year AS INTEGER) AS file_year,
        CAST(file_month AS INTEGER) AS file_month
    FROM green_trips
),
yellow_staged AS (
    SELECT
        VendorID AS vendor_id,
        tpep_pickup_datetime AS pu_timestamp,
        tpep_dropoff_datetime AS do_timestamp,
        trip_distance AS trip_distance_in_miles,
        PULocationID AS pu_location_id,
        DOLocationID AS do_location_id,
        passenger_count,
        RatecodeID AS ratecode_id,
        payment_type,
        fare_amount,
        extra AS misc_charges,
        mta_tax,
        improvement_surcharge,
        tip_amount,
        tolls_amount,
        total_amount,
        congestion_surcharge,
        airport_fee,
        CAST(NULL AS INTEGER) AS trip_type,
        file_year,
        file_month
    FROM yellow_scan
),
green_staged AS (
    SELECT
        VendorID AS vendor_id,
        lpep_pickup_datetime AS pu_timestamp,
        lpep_dropoff_datetime AS do_timestamp,
        trip_distance AS trip_distance_in_miles,
        PULocationID AS pu_location_id,
        DOLocationID AS do_location_id,
        passenger_count,
        RatecodeID AS ratecode_id,
        payment_type,
        fare_amount,
        extra AS misc_charges,
        mta_tax,
        improvement_surcharge,
        tip_amount,
        tolls_amount,
        total_amount,
        CAST(NULL AS DOUBLE) AS congestion_surcharge,
        CAST(NULL AS DOUBLE) AS airport_fee,
        trip_type,
        file_year,
        file_month
    FROM green_scan
),
stg_yellow AS (SELECT * EXCLUDE (file_year, file_month) FROM yellow_staged),
stg_green AS (SELECT * EXCLUDE (file_year, file_month) FROM green_staged),
-- Both fleets with their delivery keys, repeats kept. A duration counts seconds on the clock.
delivered AS (
    SELECT taxi_type, vendor_id, pu_timestamp, do_timestamp,
           date_diff('second', date_trunc('second', pu_timestamp), date_trunc('second', do_timestamp)) AS trip_duration_seconds,
           * EXCLUDE (taxi_type, vendor_id, pu_timestamp, do_timestamp)
    FROM (SELECT 'green' AS taxi_type, * FROM green_staged UNION ALL SELECT 'yellow', * FROM yellow_staged)
),
all_trips AS (SELECT DISTINCT * EXCLUDE (file_year, file_month) FROM delivered),
-- The numbers of the validity rules that a trip doesn't meet; a test that gives NULL isn't met.
judged_trips AS (
    SELECT * EXCLUDE tests, CAST(list_filter(range(1, 16), lambda rule: tests[rule] IS DISTINCT FROM true) AS INTEGER[]) AS failed_rules
    FROM (
        SELECT *, [
            vendor_id IN (1, 2),
            trip_duration_seconds > 0,
            trip_distance_in_miles > 0,
            ratecode_id BETWEEN 1 AND 6,
            payment_type BETWEEN 1 AND 6,
            passenger_count > 0,
            fare_amount > 0,
            misc_charges >= 0,
            mta_tax >= 0,
            improvement_surcharge >= 0,
            tip_amount >= 0,
            tolls_amount >= 0,
            total_amount > 0,
            coalesce(congestion_surcharge, 0) >= 0,
            coalesce(airport_fee, 0) >= 0
        ] AS tests
        FROM all_trips
    )
),
filtered_trips AS (SELECT * EXCLUDE failed_rules FROM judged_trips WHERE len(failed_rules) = 0),
zones AS (
    SELECT
        CAST(LocationID AS INTEGER) AS LocationID,
        trim(Borough, '"') AS Borough,
        trim(Zone, '"') AS Zone,
        trim(service_zone, '"') AS service_zone
    FROM taxi_zones
),
trip_ends AS (SELECT unnest([pu_timestamp, do_timestamp]) AS moment FROM filtered_trips),
combined_dates AS (SELECT DISTINCT CAST(moment AS DATE) AS date_ts FROM trip_ends),
combined_times AS (SELECT DISTINCT strftime(moment, '%H:%M:%S.%f') AS time_ts FROM trip_ends),
located_trips AS (
    SELECT
        *,
        (SELECT count(*) FROM zones WHERE LocationID = pu_location_id)
            * (SELECT count(*) FROM zones WHERE LocationID = do_location_id) AS fact_rows
    FROM filtered_trips
    WHERE fact_rows > 0
)
