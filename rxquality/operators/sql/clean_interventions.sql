-- One clean record per intervention with normalised codes.
SELECT intervention_id, member_id,
       upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
       upper(regexp_replace(intervention_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS intervention_type,
       intervention_date,
       upper(regexp_replace(outcome, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS outcome,
       pharmacist_npi, notes_available, CAST(year(intervention_date) AS INTEGER) AS measurement_year
FROM (SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY _load_timestamp DESC NULLS LAST) AS rn
      FROM raw_mtm_interventions)
WHERE rn = 1 AND intervention_date IS NOT NULL
