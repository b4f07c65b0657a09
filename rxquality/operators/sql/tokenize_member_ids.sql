-- Profiles with a keyed SHA-256 pseudonym (key 'audit-extract-key') in place of the member id.
WITH RECURSIVE {{curated}}, {{fact}},
profile AS (
    SELECT member_id, measurement_year, any_value(contract_id) AS contract_id, max(risk_score) AS overall_risk_score
    FROM fact GROUP BY member_id, measurement_year
)
SELECT md5(member_id || '|' || CAST(measurement_year AS VARCHAR)) AS profile_id,
       sha256('audit-extract-key|' || member_id) AS member_token, contract_id, measurement_year,
       overall_risk_score,
       CASE WHEN overall_risk_score >= 0.750 THEN 'HIGH' WHEN overall_risk_score >= 0.500 THEN 'MEDIUM'
            ELSE 'LOW' END AS priority_tier
FROM profile
