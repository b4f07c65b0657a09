-- Adherence results for 2024, one row per member and PDC code.
WITH RECURSIVE {{curated}}, {{fact}}
SELECT member_id, measure_code, pdc_value, compliance_flag, gap_status, risk_score
FROM fact WHERE measurement_year = 2024 AND measure_code LIKE 'PDC_%'
