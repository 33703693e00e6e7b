-- Repeated zone ids and zone names shared by several ids.
SELECT 'repeated_id' AS kind, CAST(LocationID AS VARCHAR) AS value, [LocationID] AS location_ids, count(*) AS rows
FROM zones WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) > 1
UNION ALL
SELECT 'shared_name', Zone, list_sort(list(DISTINCT LocationID)), count(*)
FROM zones WHERE Zone IS NOT NULL AND LocationID IS NOT NULL GROUP BY Zone HAVING count(DISTINCT LocationID) > 1
