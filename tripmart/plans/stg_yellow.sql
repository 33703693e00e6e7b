-- Yellow trips in the staged schema.
SELECT * FROM stg_yellow
