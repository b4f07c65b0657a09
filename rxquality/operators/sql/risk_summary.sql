-- Member count and exact mean risk (half-even, 3 places) per contract for 2024 profiles.
WITH RECURSIVE {{curated}}, {{fact}},
profile AS (
    SELECT member_id, any_value(contract_id) AS contract_id, max(risk_score) AS overall_risk_score
    FROM fact WHERE measurement_year = 2024 GROUP BY member_id
),
agg AS (
    SELECT contract_id, count(*) AS n, sum(CAST(overall_risk_score * 1000 AS BIGINT)) AS units,
           count(overall_risk_score) AS scored
    FROM profile GROUP BY contract_id
)
SELECT contract_id, CAST(n AS BIGINT) AS member_count, n < 11 AS suppressed,
       CAST(CASE WHEN n >= 11 AND scored > 0 THEN
            (units // scored + CASE WHEN 2 * (units % scored) > scored THEN 1
                                    WHEN 2 * (units % scored) = scored AND (units // scored) % 2 = 1 THEN 1
                                    ELSE 0 END) / 1000.0 END AS DECIMAL(5,3)) AS avg_risk_score
FROM agg
