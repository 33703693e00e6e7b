-- Counts the trips under way at every pickup and at every midnight that a trip runs through.
WITH touched AS (
    SELECT taxi_type, pu_timestamp, do_timestamp,
           unnest(generate_series(date_trunc('day', pu_timestamp), date_trunc('day', do_timestamp - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS midnight
    FROM filtered_trips
),
moments AS (
    SELECT DISTINCT taxi_type, greatest(pu_timestamp, midnight) AS moment FROM touched
),
numbers AS (
    SELECT m.taxi_type, m.moment, count(*) AS under_way
    FROM moments m JOIN filtered_trips t ON t.taxi_type = m.taxi_type AND t.pu_timestamp <= m.moment AND t.do_timestamp > m.moment
    GROUP BY ALL
),
peaks AS (
    SELECT taxi_type, CAST(moment AS DATE) AS trip_date, max(under_way) AS peak_trips, arg_min(moment, (-under_way, moment)) AS peak_start
    FROM numbers GROUP BY ALL
)
SELECT taxi_type, trip_date, active_trips, peak_trips, peak_start
FROM peaks JOIN (SELECT taxi_type, CAST(midnight AS DATE) AS trip_date, count(*) AS active_trips FROM touched GROUP BY ALL) USING (taxi_type, trip_date)
