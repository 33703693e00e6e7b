-- Monthly revenue per fleet with the change from the previous month.
WITH months AS (
    SELECT
        date_trunc('month', pu_timestamp) AS month,
        coalesce(sum(total_amount * fact_rows) FILTER (taxi_type = 'green'), 0.0::DOUBLE) AS green,
        coalesce(sum(total_amount * fact_rows) FILTER (taxi_type = 'yellow'), 0.0::DOUBLE) AS yellow
    FROM located_trips
    GROUP BY ALL
),
fleets AS (
    UNPIVOT months ON green, yellow INTO NAME taxi_type VALUE revenue
)
SELECT
    now.taxi_type,
    CAST(year(now.month) AS INTEGER) AS revenue_year,
    CAST(month(now.month) AS INTEGER) AS revenue_month,
    now.revenue,
    before.revenue AS prev_revenue,
    now.revenue - before.revenue AS change,
    100 * (now.revenue - before.revenue) / nullif(before.revenue, 0) AS change_pct
FROM fleets AS now
LEFT JOIN fleets AS before ON before.taxi_type = now.taxi_type AND before.month + INTERVAL 1 MONTH = now.month
