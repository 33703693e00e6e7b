-- Delivered, distinct and removed rows per fleet and delivery.
SELECT taxi_type, file_year, file_month,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS removed_rows
FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL)
GROUP BY taxi_type, file_year, file_month
