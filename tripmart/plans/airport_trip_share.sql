-- Airport trip share per fleet and pickup month.
SELECT taxi_type, CAST(year(pu_timestamp) AS INTEGER) AS pickup_year, CAST(month(pu_timestamp) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE airport_fee > 0 OR ratecode_id IN (2, 3)) AS BIGINT) AS airport_trips,
       count(*) FILTER (WHERE airport_fee > 0 OR ratecode_id IN (2, 3)) / count(*) AS airport_share,
       sum(coalesce(airport_fee, 0)) AS airport_fee_total
FROM filtered_trips GROUP BY ALL
