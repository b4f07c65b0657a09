-- 2024 profiles by descending risk per contract; contracts under 11 profiles hidden.
WITH RECURSIVE {{curated}}, {{fact}}, {{profile}},
rows AS (SELECT * FROM profile WHERE measurement_year = 2024),
visible AS (SELECT contract_id FROM rows GROUP BY contract_id HAVING count(*) >= 11)
SELECT contract_id,
       CAST(row_number() OVER (PARTITION BY contract_id ORDER BY overall_risk_score DESC NULLS LAST, member_id) AS INTEGER) AS risk_rank,
       member_id, overall_risk_score, priority_tier, open_gap_count
FROM rows WHERE contract_id IN (SELECT contract_id FROM visible)
