-- Green trips in the staged schema.
SELECT * FROM stg_green
