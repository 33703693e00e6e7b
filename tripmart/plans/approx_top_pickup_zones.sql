-- Pickup zones with at least one percent of their fleet's trips.
SELECT z.taxi_type, z.pu_location_id, z.trips
FROM (SELECT taxi_type, pu_location_id, CAST(count(*) AS BIGINT) AS trips FROM filtered_trips GROUP BY ALL) AS z
JOIN (SELECT taxi_type, count(*) AS n FROM filtered_trips GROUP BY ALL) AS t USING (taxi_type)
WHERE z.pu_location_id IS NOT NULL AND z.trips >= 0.01 * t.n
