-- Payment dimension.
WITH dim_payment AS (
    SELECT
        CAST(row_number() OVER (ORDER BY payment_type) AS BIGINT) AS payment_key,
        payment_type,
        CASE payment_type WHEN 1 THEN 'Credit' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
             WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_desc
    FROM (SELECT DISTINCT payment_type FROM filtered_trips)
)
SELECT * FROM dim_payment
