-- Valid trips per unknown zone id and side.
WITH sides AS (
    SELECT taxi_type, 'pickup' AS side, pu_location_id AS location_id FROM filtered_trips
    UNION ALL
    SELECT taxi_type, 'dropoff' AS side, do_location_id AS location_id FROM filtered_trips
)
SELECT taxi_type, side, location_id, CAST(count(*) AS BIGINT) AS trips
FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
GROUP BY taxi_type, side, location_id
