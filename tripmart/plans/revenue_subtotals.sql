-- Fact rows and revenue for all subsets of four columns.
SELECT taxi_type, pickup_month, pickup_borough, payment_desc,
       grouping(taxi_type) = 1 AS all_fleets, grouping(pickup_month) = 1 AS all_months,
       grouping(pickup_borough) = 1 AS all_boroughs, grouping(payment_desc) = 1 AS all_payments,
       count(*) AS trips, sum(total_amount) AS revenue
FROM (
    SELECT taxi_type, CAST(date_trunc('month', pu_timestamp) AS DATE) AS pickup_month, here.Borough AS pickup_borough, total_amount,
           ['Credit', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type] AS payment_desc
    FROM filtered_trips, zones AS here, zones AS there
    WHERE here.LocationID = pu_location_id AND there.LocationID = do_location_id
)
GROUP BY CUBE (taxi_type, pickup_month, pickup_borough, payment_desc)
