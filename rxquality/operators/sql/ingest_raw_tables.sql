-- Rows read, rows with a missing key and rows with an over-long string, per raw table.
SELECT 'raw_members' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE coalesce(trim(member_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                              OR coalesce(trim(contract_id, ' \t\n\r' || chr(11) || chr(12)), '') = '') AS BIGINT) AS rows_null_key,
       CAST(count(*) FILTER (WHERE length(member_id) > 20 OR length(contract_id) > 10 OR length(plan_id) > 10
                              OR length(state_code) > 2 OR length(gender_code) > 1
                              OR length(low_income_subsidy_code) > 50 OR length(_source_system) > 50) AS BIGINT) AS rows_too_long
FROM raw_members
UNION ALL
SELECT 'raw_pharmacy_claims', count(*),
       count(*) FILTER (WHERE coalesce(trim(claim_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(member_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(contract_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''),
       count(*) FILTER (WHERE length(claim_id) > 50 OR length(member_id) > 20 OR length(contract_id) > 10
                         OR length(plan_id) > 10 OR length(ndc) > 11 OR length(drug_class) > 50
                         OR length(pharmacy_npi) > 10 OR length(prescriber_npi) > 10
                         OR length(_source_system) > 50)
FROM raw_pharmacy_claims
UNION ALL
SELECT 'raw_drug_reference', count(*),
       count(*) FILTER (WHERE coalesce(trim(ndc, ' \t\n\r' || chr(11) || chr(12)), '') = ''),
       count(*) FILTER (WHERE length(ndc) > 11 OR length(drug_name) > 200 OR length(rxnorm_cui) > 50
                         OR length(therapeutic_class) > 100 OR length(generic_indicator) > 50)
FROM raw_drug_reference
UNION ALL
SELECT 'raw_mtm_interventions', count(*),
       count(*) FILTER (WHERE coalesce(trim(intervention_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(member_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(contract_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''),
       count(*) FILTER (WHERE length(intervention_id) > 50 OR length(member_id) > 20 OR length(contract_id) > 10
                         OR length(intervention_type) > 50 OR length(outcome) > 50 OR length(pharmacist_npi) > 10)
FROM raw_mtm_interventions
UNION ALL
SELECT 'raw_patient_safety_gaps', count(*),
       count(*) FILTER (WHERE coalesce(trim(gap_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(member_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(contract_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''),
       count(*) FILTER (WHERE length(gap_id) > 50 OR length(member_id) > 20 OR length(contract_id) > 10
                         OR length(measure_code) > 50 OR length(gap_status) > 50 OR length(evidence_summary) > 2000)
FROM raw_patient_safety_gaps
UNION ALL
SELECT 'raw_document_chunks', count(*),
       count(*) FILTER (WHERE coalesce(trim(chunk_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''
                         OR coalesce(trim(doc_id, ' \t\n\r' || chr(11) || chr(12)), '') = ''),
       count(*) FILTER (WHERE length(chunk_id) > 50 OR length(doc_id) > 100 OR length(doc_title) > 500
                         OR length(doc_type) > 50 OR length(measure_code) > 50 OR length(therapeutic_class) > 100
                         OR length(contract_id) > 10 OR length(severity_level) > 50 OR length(chunk_text) > 8192)
FROM raw_document_chunks
