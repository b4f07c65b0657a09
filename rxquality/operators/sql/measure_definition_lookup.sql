-- Current definition of each requested code, or a not-found row.
WITH wanted AS (SELECT unnest(['HRM_V1', 'PDC_STATIN', 'PDC_RASA', 'PDC_DIAB', 'SUPD_V1',
                               'DDI_WARFARIN_NSAID', 'CMR_V1', 'UNKNOWN_V9']) AS measure_code),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY measure_code
                                                ORDER BY measurement_year DESC, effective_start_date DESC,
                                                         measure_version DESC) AS rn
                   FROM measure_definitions) WHERE rn = 1
)
SELECT w.measure_code, l.measure_code IS NOT NULL AS found, l.measure_version, l.measurement_year,
       l.measure_name, l.pdc_threshold, l.star_rating_direction, l.spec_confirmed
FROM wanted w LEFT JOIN latest l USING (measure_code)
