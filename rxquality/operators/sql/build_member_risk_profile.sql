-- One risk profile per member and year with fact rows.
WITH RECURSIVE {{curated}}, {{fact}},
per_member AS (
    SELECT member_id, measurement_year, any_value(contract_id) AS contract_id,
           max(risk_score) AS overall_risk_score,
           coalesce(bool_or(measure_code = 'HRM_V1' AND NOT compliance_flag), false) AS hrm_risk_flag,
           coalesce(bool_or(measure_code = 'DDI_WARFARIN_NSAID' AND NOT compliance_flag), false) AS ddi_risk_flag,
           coalesce(bool_or(measure_code LIKE 'PDC\_%' ESCAPE '\' AND NOT compliance_flag), false) AS pdc_risk_flag,
           coalesce(bool_or(measure_code = 'SUPD_V1' AND NOT compliance_flag), false) AS supd_risk_flag,
           count(*) FILTER (WHERE gap_status = 'OPEN') AS open_gap_count
    FROM fact GROUP BY member_id, measurement_year
),
iv AS (
    SELECT member_id, y, max(intervention_date) AS last_date, count(*) AS n
    FROM interventions_clean GROUP BY member_id, y
)
SELECT md5(p.member_id || '|' || CAST(p.measurement_year AS VARCHAR)) AS profile_id,
       p.member_id, p.contract_id, p.measurement_year, p.overall_risk_score,
       p.hrm_risk_flag, p.ddi_risk_flag, p.pdc_risk_flag, p.supd_risk_flag,
       CAST(p.open_gap_count AS BIGINT) AS open_gap_count, i.last_date AS last_intervention_date,
       CAST(coalesce(i.n, 0) AS BIGINT) AS intervention_count,
       CASE WHEN p.overall_risk_score >= 0.750 THEN 'HIGH'
            WHEN p.overall_risk_score >= 0.500 THEN 'MEDIUM' ELSE 'LOW' END AS priority_tier
FROM per_member p LEFT JOIN iv i ON i.member_id = p.member_id AND i.y = p.measurement_year
