-- Definition fields that changed between consecutive versions of each measure.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY measure_code ORDER BY effective_start_date, measure_version) AS o
    FROM (SELECT DISTINCT ON (measure_code, measure_version) * FROM measure_definitions)
),
t AS (
    SELECT measure_code, measure_version, o, f.field_name, f.val
    FROM v, LATERAL (VALUES
        ('measure_name', measure_name), ('measure_domain', measure_domain), ('description', description),
        ('denominator_logic_summary', denominator_logic_summary),
        ('numerator_logic_summary', numerator_logic_summary),
        ('exclusion_logic_summary', exclusion_logic_summary),
        ('pdc_threshold', CAST(pdc_threshold AS VARCHAR)),
        ('star_rating_direction', star_rating_direction),
        ('spec_confirmed', CASE WHEN spec_confirmed THEN 'true' WHEN NOT spec_confirmed THEN 'false' END),
        ('cut_point_2', CAST(cut_point_2 AS VARCHAR)), ('cut_point_3', CAST(cut_point_3 AS VARCHAR)),
        ('cut_point_4', CAST(cut_point_4 AS VARCHAR)), ('cut_point_5', CAST(cut_point_5 AS VARCHAR))) f(field_name, val)
)
SELECT a.measure_code, a.measure_version AS from_version, b.measure_version AS to_version,
       a.field_name, a.val AS old_value, b.val AS new_value
FROM t a JOIN t b ON a.measure_code = b.measure_code AND b.o = a.o + 1 AND a.field_name = b.field_name
WHERE a.val IS DISTINCT FROM b.val
