-- Zone lookup with enclosing quotes removed.
SELECT * FROM zones
