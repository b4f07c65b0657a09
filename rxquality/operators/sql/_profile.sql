-- Member risk profile over the fact fragment.
profile AS (
    SELECT p.*, md5(p.member_id || '|' || CAST(p.measurement_year AS VARCHAR)) AS profile_id,
           CASE WHEN p.overall_risk_score >= 0.750 THEN 'HIGH' WHEN p.overall_risk_score >= 0.500 THEN 'MEDIUM'
                ELSE 'LOW' END AS priority_tier
    FROM (SELECT member_id, measurement_year, any_value(contract_id) AS contract_id,
                 max(risk_score) AS overall_risk_score,
                 CAST(count(*) FILTER (WHERE gap_status = 'OPEN') AS BIGINT) AS open_gap_count
          FROM fact GROUP BY member_id, measurement_year) p
)
