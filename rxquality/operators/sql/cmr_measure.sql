-- Medication review completion, 2024.
WITH {{curated}},
iv AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY intervention_id
                                     ORDER BY _load_timestamp DESC NULLS LAST) AS rn
        FROM raw_mtm_interventions) WHERE rn = 1 AND intervention_date IS NOT NULL
)
SELECT m.member_id, m.contract_id, 2024 AS measurement_year,
       CAST(count(*) AS BIGINT) AS intervention_count,
       coalesce(bool_or(upper(regexp_replace(i.intervention_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'CMR'
                        AND upper(regexp_replace(i.outcome, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'COMPLETED'), false) AS in_numerator
FROM full_year_2024 m JOIN iv i ON i.member_id = m.member_id AND year(i.intervention_date) = 2024
GROUP BY m.member_id, m.contract_id
