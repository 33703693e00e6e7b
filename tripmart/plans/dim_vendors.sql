-- Vendor dimension.
WITH dim_vendors AS (
    SELECT
        CAST(row_number() OVER (ORDER BY vendor_id) AS BIGINT) AS vendor_key,
        vendor_id,
        CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' END AS vendor
    FROM (SELECT DISTINCT vendor_id FROM filtered_trips)
)
SELECT * FROM dim_vendors
