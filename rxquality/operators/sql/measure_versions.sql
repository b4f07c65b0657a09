-- Every distinct version of each measure, numbered oldest first.
SELECT measure_code, measure_version,
       CAST(row_number() OVER (PARTITION BY measure_code
                               ORDER BY effective_start_date, measure_version) AS INTEGER) AS version_order,
       measurement_year, effective_start_date, effective_end_date, spec_confirmed
FROM (SELECT DISTINCT ON (measure_code, measure_version) * FROM measure_definitions)
