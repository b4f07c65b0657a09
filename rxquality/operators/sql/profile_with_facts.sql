-- Each profile with that member's measure results for the same year.
WITH RECURSIVE {{curated}}, {{fact}}, {{profile}}
SELECT p.profile_id, p.member_id, p.measurement_year, p.priority_tier, p.overall_risk_score,
       f.measure_code, f.compliance_flag, f.risk_score, f.gap_status
FROM profile p LEFT JOIN fact f ON f.member_id = p.member_id AND f.measurement_year = p.measurement_year
