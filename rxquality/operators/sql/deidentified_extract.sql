-- Risk profiles of 2024 without ids: groups under 11 give up one attribute after another.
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
),
profile AS (
    SELECT p.*, coalesce(i.n, 0) AS intervention_count, CASE WHEN p.overall_risk_score >= 0.750 THEN 'HIGH' WHEN p.overall_risk_score >= 0.500 THEN 'MEDIUM' ELSE 'LOW' END AS priority_tier
    FROM per_member p LEFT JOIN iv i ON i.member_id = p.member_id AND i.y = p.measurement_year
),
people AS (
    SELECT coalesce(nullif(m.state_code, ''), 'UNKNOWN') AS state_code,
           CASE WHEN 2024 - m.birth_year < 65 THEN '<65' WHEN 2024 - m.birth_year <= 69 THEN '65-69'
                WHEN 2024 - m.birth_year <= 74 THEN '70-74' WHEN 2024 - m.birth_year <= 79 THEN '75-79' ELSE '80+' END AS age_band,
           coalesce(nullif(m.gender_code, ''), 'UNKNOWN') AS gender_code,
           coalesce(nullif(m.low_income_subsidy_code, ''), 'UNKNOWN') AS low_income_subsidy_code, p.overall_risk_score,
           p.hrm_risk_flag, p.ddi_risk_flag, p.pdc_risk_flag, p.supd_risk_flag, p.open_gap_count, p.intervention_count, p.priority_tier
    FROM profile p JOIN members_clean m ON m.member_id = p.member_id WHERE p.measurement_year = 2024
),
round1 AS (SELECT *, count(*) OVER (PARTITION BY state_code, age_band, gender_code, low_income_subsidy_code) AS n FROM people),
left1 AS (SELECT * EXCLUDE (n) FROM round1 WHERE n < 11),
round2 AS (SELECT *, count(*) OVER (PARTITION BY state_code, age_band, gender_code, low_income_subsidy_code) AS n FROM (SELECT * REPLACE ('*' AS state_code) FROM left1)),
left2 AS (SELECT * EXCLUDE (n) FROM round2 WHERE n < 11),
round3 AS (SELECT *, count(*) OVER (PARTITION BY state_code, age_band, gender_code, low_income_subsidy_code) AS n FROM (SELECT * REPLACE ('*' AS state_code, '*' AS age_band) FROM left2)),
left3 AS (SELECT * EXCLUDE (n) FROM round3 WHERE n < 11),
round4 AS (SELECT *, count(*) OVER (PARTITION BY state_code, age_band, gender_code, low_income_subsidy_code) AS n FROM (SELECT * REPLACE ('*' AS state_code, '*' AS age_band, '*' AS gender_code) FROM left3)),
left4 AS (SELECT * EXCLUDE (n) FROM round4 WHERE n < 11),
round5 AS (SELECT *, count(*) OVER (PARTITION BY state_code, age_band, gender_code, low_income_subsidy_code) AS n FROM (SELECT * REPLACE ('*' AS state_code, '*' AS age_band, '*' AS gender_code, '*' AS low_income_subsidy_code) FROM left4)),
left5 AS (SELECT * EXCLUDE (n) FROM round5 WHERE n < 11)
SELECT * EXCLUDE (n) FROM round1 WHERE n >= 11
UNION ALL SELECT * EXCLUDE (n) FROM round2 WHERE n >= 11
UNION ALL SELECT * EXCLUDE (n) FROM round3 WHERE n >= 11
UNION ALL SELECT * EXCLUDE (n) FROM round4 WHERE n >= 11
UNION ALL SELECT * EXCLUDE (n) FROM round5 WHERE n >= 11
