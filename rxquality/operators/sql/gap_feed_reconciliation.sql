-- Where the latest reported gap and the measure result contradict each other.
WITH RECURSIVE {{curated}}, {{fact}},
reported AS (
    SELECT member_id, measure_code, measurement_year, gap_id, contract_id,
           coalesce(upper(regexp_replace(gap_status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'CLOSED', false) AS closed,
           row_number() OVER (PARTITION BY member_id, measure_code, measurement_year
                              ORDER BY gap_detected_date DESC NULLS LAST, _load_timestamp DESC NULLS LAST, gap_id DESC) AS rn
    FROM raw_patient_safety_gaps WHERE measure_code IS NOT NULL AND measurement_year BETWEEN 2022 AND 2024
)
SELECT member_id, measure_code, measurement_year,
       coalesce(f.contract_id, upper(regexp_replace(r.contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))) AS contract_id,
       CASE WHEN f.member_id IS NULL THEN 'NOT_IN_MEASURE' WHEN r.gap_id IS NULL THEN 'NOT_REPORTED'
            WHEN r.closed THEN 'CLOSED_BUT_FAILING' ELSE 'NOT_CONFIRMED' END AS finding, r.gap_id
FROM fact f FULL JOIN (SELECT * FROM reported WHERE rn = 1) r USING (member_id, measure_code, measurement_year)
WHERE f.member_id IS NULL OR (r.gap_id IS NULL AND NOT f.compliance_flag) OR (r.gap_id IS NOT NULL AND f.compliance_flag <> r.closed)
