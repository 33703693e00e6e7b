-- Distinct unified trips of both fleets.
SELECT * FROM all_trips
