-- Ten busiest green pickup zone names; ties broken by name.
SELECT Zone AS zone, taxi_type, CAST(sum(fact_rows) AS BIGINT) AS total_trips
FROM located_trips JOIN zones ON LocationID = pu_location_id
WHERE taxi_type = 'green'
GROUP BY ALL
ORDER BY total_trips DESC, zone NULLS LAST
LIMIT 10
