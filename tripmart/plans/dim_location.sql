-- Location dimension.
WITH dim_location AS (
    SELECT LocationID AS location_key, Borough AS borough, Zone AS zone, service_zone FROM zones
)
SELECT * FROM dim_location
