-- Trip-type dimension.
WITH dim_trip_type AS (
    SELECT
        CAST(row_number() OVER (ORDER BY trip_type NULLS LAST) AS BIGINT) AS trip_type_key,
        trip_type AS trip_type_id,
        CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' END AS trip_type
    FROM (SELECT DISTINCT trip_type FROM filtered_trips)
)
SELECT * FROM dim_trip_type
