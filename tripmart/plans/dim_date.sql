-- Calendar dimension.
WITH dim_date AS (
    SELECT
        CAST(row_number() OVER (ORDER BY date_ts) AS BIGINT) AS date_key,
        date_ts AS date,
        CAST(year(date_ts) AS INTEGER) AS year,
        CAST(quarter(date_ts) AS INTEGER) AS quarter,
        CAST(month(date_ts) AS INTEGER) AS month,
        strftime(date_ts, '%b') AS monthname,
        CAST(weekofyear(date_ts) AS INTEGER) AS week,
        CAST(day(date_ts) AS INTEGER) AS day,
        strftime(date_ts, '%a') AS day_of_week
    FROM combined_dates
)
SELECT * FROM dim_date
