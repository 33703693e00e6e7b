-- Trips with a neighbour in time on the same way.
WITH gaps AS (
    SELECT taxi_type, pu_location_id,
           pu_timestamp - lag(pu_timestamp) OVER same_way AS since_last,
           lead(pu_timestamp) OVER same_way - pu_timestamp AS until_next
    FROM filtered_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    WINDOW same_way AS (PARTITION BY taxi_type, pu_location_id, do_location_id ORDER BY pu_timestamp)
)
SELECT taxi_type, pu_location_id, count(*) AS trips,
       count(*) FILTER (WHERE least(since_last, until_next) <= INTERVAL 300 SECOND) AS shareable_trips,
       shareable_trips / trips AS shareable_share
FROM gaps GROUP BY ALL
