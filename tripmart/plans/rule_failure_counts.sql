-- Rule failures per fleet and rule.
SELECT taxi_type, CAST(rule AS INTEGER) AS rule,
       count(*) FILTER (WHERE list_contains(failed_rules, rule)) AS failed_rows,
       count(failed_rules) AS total_rows,
       count(*) FILTER (WHERE len(failed_rules) = 0) AS kept_rows
FROM (VALUES ('green'), ('yellow')) AS fleets(taxi_type) CROSS JOIN range(1, 16) AS numbers(rule) LEFT JOIN judged_trips USING (taxi_type)
GROUP BY ALL
