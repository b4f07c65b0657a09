-- HIGH-tier profiles per contract and year.
WITH RECURSIVE {{curated}}, {{fact}},
profile AS (
    SELECT member_id, measurement_year, any_value(contract_id) AS contract_id,
           max(risk_score) AS overall_risk_score
    FROM fact GROUP BY member_id, measurement_year
)
SELECT contract_id, measurement_year,
       CAST(count(*) FILTER (WHERE overall_risk_score >= 0.750) AS BIGINT) AS high_risk_members,
       CAST(count(*) AS BIGINT) AS members
FROM profile GROUP BY ALL
