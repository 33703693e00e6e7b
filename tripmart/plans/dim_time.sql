-- Clock-time dimension.
WITH dim_time AS (
    SELECT
        CAST(row_number() OVER (ORDER BY time_ts) AS BIGINT) AS time_key,
        time_ts AS time,
        CAST(substr(time_ts, 1, 2) AS INTEGER) AS hour,
        CAST(substr(time_ts, 4, 2) AS INTEGER) AS minute,
        CAST(substr(time_ts, 7, 2) AS INTEGER) AS second,
        CASE WHEN CAST(substr(time_ts, 1, 2) AS INTEGER) < 6 THEN 'night'
             WHEN CAST(substr(time_ts, 1, 2) AS INTEGER) < 12 THEN 'morning'
             WHEN CAST(substr(time_ts, 1, 2) AS INTEGER) < 18 THEN 'afternoon'
             ELSE 'evening' END AS time_of_day
    FROM combined_times
)
SELECT * FROM dim_time
