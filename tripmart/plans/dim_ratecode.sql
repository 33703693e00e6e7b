-- Rate-code dimension.
WITH dim_ratecode AS (
    SELECT
        CAST(row_number() OVER (ORDER BY ratecode_id) AS BIGINT) AS ratecode_key,
        ratecode_id,
        CASE ratecode_id WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
             WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride' END AS ratecode
    FROM (SELECT DISTINCT ratecode_id FROM filtered_trips)
)
SELECT * FROM dim_ratecode
