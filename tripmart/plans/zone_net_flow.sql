-- Daily drop-offs minus pickups per fleet and zone.
SELECT location_id, flow_date, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
       CAST(sum(d) - sum(p) AS BIGINT) AS net_flow
FROM (
    SELECT CAST(pu_timestamp AS DATE) AS flow_date, pu_location_id AS location_id, 1 AS p, 0 AS d FROM filtered_trips
    UNION ALL
    SELECT CAST(do_timestamp AS DATE), do_location_id, 0, 1 FROM filtered_trips
)
WHERE location_id IS NOT NULL
GROUP BY location_id, flow_date
