-- First load into an empty table: one row per (code, version), earliest load time.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY measure_code, measure_version ORDER BY _load_timestamp) AS rn
    FROM measure_definitions) WHERE rn = 1
