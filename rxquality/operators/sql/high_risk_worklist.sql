-- 2024 members with failing measures, last fill, days since and the review flag.
WITH RECURSIVE {{curated}}, {{fact}},
failing AS (
    SELECT member_id, any_value(contract_id) AS contract_id, list_sort(list(DISTINCT measure_code)) AS gap_codes
    FROM fact WHERE measurement_year = 2024 AND NOT compliance_flag GROUP BY member_id
),
risk AS (SELECT member_id, max(risk_score) AS overall_risk_score FROM fact
         WHERE measurement_year = 2024 GROUP BY member_id),
last_fill AS (SELECT member_id, max(fill_date) AS last_fill_date FROM claims_ok
              WHERE year(fill_date) = 2024 GROUP BY member_id)
SELECT f.member_id, f.contract_id, f.gap_codes, l.last_fill_date,
       CAST(datediff('day', l.last_fill_date, DATE '2024-12-31') AS INTEGER) AS days_since_last_fill,
       r.overall_risk_score,
       coalesce(r.overall_risk_score >= 0.850, false) OR list_contains(f.gap_codes, 'DDI_WARFARIN_NSAID') AS review_flag
FROM failing f LEFT JOIN last_fill l USING (member_id) LEFT JOIN risk r USING (member_id)
