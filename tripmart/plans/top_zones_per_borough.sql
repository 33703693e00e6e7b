-- Three busiest pickup zones per month and borough, ties included.
SELECT
    CAST(year(pu_timestamp) AS INTEGER) AS pickup_year,
    CAST(month(pu_timestamp) AS INTEGER) AS pickup_month,
    Borough AS borough,
    LocationID AS location_key,
    min(Zone) AS zone,
    CAST(sum(fact_rows) AS BIGINT) AS trips,
    CAST(rank() OVER (PARTITION BY pickup_year, pickup_month, Borough ORDER BY sum(fact_rows) DESC) AS INTEGER) AS zone_rank
FROM located_trips JOIN zones ON LocationID = pu_location_id
GROUP BY pickup_year, pickup_month, Borough, LocationID
QUALIFY zone_rank <= 3
