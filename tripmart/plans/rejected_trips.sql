-- Unified trips failing at least one rule, with the rules failed.
SELECT * FROM judged_trips WHERE len(failed_rules) > 0
