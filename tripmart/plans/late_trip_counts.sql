-- Pickups in, before and after each delivery's month.
SELECT taxi_type, file_year, file_month, CAST(total_rows AS BIGINT) AS total_rows, CAST(in_month AS BIGINT) AS in_month,
       CAST(earlier AS BIGINT) AS earlier, CAST(later AS BIGINT) AS later, CAST(null_pickup AS BIGINT) AS null_pickup,
       min_pickup, max_pickup
FROM (
    SELECT 'green' AS taxi_type, file_year, file_month,
        count(*) AS total_rows,
        count(*) FILTER (WHERE lpep_pickup_datetime >= make_timestamp(file_year, file_month, 1, 0, 0, 0)
                           AND lpep_pickup_datetime < make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS in_month,
        count(*) FILTER (WHERE lpep_pickup_datetime < make_timestamp(file_year, file_month, 1, 0, 0, 0)) AS earlier,
        count(*) FILTER (WHERE lpep_pickup_datetime >= make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS later,
        count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS null_pickup,
        min(lpep_pickup_datetime) AS min_pickup,
        max(lpep_pickup_datetime) AS max_pickup
    FROM green_scan GROUP BY file_year, file_month
    UNION ALL
    SELECT 'yellow' AS taxi_type, file_year, file_month,
        count(*) AS total_rows,
        count(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(file_year, file_month, 1, 0, 0, 0)
                           AND tpep_pickup_datetime < make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS in_month,
        count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(file_year, file_month, 1, 0, 0, 0)) AS earlier,
        count(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS later,
        count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
        min(tpep_pickup_datetime) AS min_pickup,
        max(tpep_pickup_datetime) AS max_pickup
    FROM yellow_scan GROUP BY file_year, file_month
)
