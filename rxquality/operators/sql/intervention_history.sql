-- Interventions per member in date order with prior attempts and non-responses.
WITH iv AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY intervention_id
                                     ORDER BY _load_timestamp DESC NULLS LAST) AS rn
        FROM raw_mtm_interventions) WHERE rn = 1 AND intervention_date IS NOT NULL
),
c AS (
    SELECT intervention_id, member_id, intervention_date,
           upper(regexp_replace(intervention_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS intervention_type,
           upper(regexp_replace(outcome, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS outcome
    FROM iv
)
SELECT intervention_id, member_id, intervention_date, intervention_type, outcome,
       CAST(row_number() OVER w AS INTEGER) AS attempt_number,
       CAST(coalesce(sum(CASE WHEN outcome = 'NO_RESPONSE' THEN 1 ELSE 0 END)
                     OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS prior_non_responses
FROM c
WINDOW w AS (PARTITION BY member_id ORDER BY intervention_date, intervention_id)
