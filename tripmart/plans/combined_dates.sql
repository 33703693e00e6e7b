-- Dates at either end of a valid trip.
SELECT * FROM combined_dates
