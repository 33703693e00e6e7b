-- Tipping per fleet and payment type.
SELECT taxi_type, payment_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE tip_amount > 0) AS BIGINT) AS tipped_trips,
       sum(tip_amount) AS tip_total, sum(fare_amount) AS fare_total, sum(tip_amount) / sum(fare_amount) AS tip_share
FROM filtered_trips WHERE NOT (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) GROUP BY ALL
