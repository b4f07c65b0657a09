-- Risk profiles as user analyst_007 in the ANALYST role may see them.
WITH RECURSIVE {{curated}}, {{fact}},
granted AS (
    SELECT DISTINCT upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id
    FROM contract_user_access_map
    WHERE lower(regexp_replace(username, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'analyst_007'
),
profile AS (
    SELECT member_id, measurement_year, any_value(contract_id) AS contract_id, max(risk_score) AS overall_risk_score
    FROM fact GROUP BY member_id, measurement_year
)
SELECT md5(member_id || '|' || CAST(measurement_year AS VARCHAR)) AS profile_id,
       'MBR***' || right(member_id, 4) AS member_id, contract_id, measurement_year, overall_risk_score,
       CASE WHEN overall_risk_score >= 0.750 THEN 'HIGH' WHEN overall_risk_score >= 0.500 THEN 'MEDIUM'
            ELSE 'LOW' END AS priority_tier
FROM profile WHERE contract_id IN (SELECT contract_id FROM granted)
