-- Unified trips passing all fifteen validity rules.
SELECT * FROM filtered_trips
