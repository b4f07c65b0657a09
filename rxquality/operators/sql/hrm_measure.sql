-- High-risk medication, 2024: full-year members aged 65 or more.
WITH {{curated}}
SELECT m.member_id, m.contract_id, 2024 AS measurement_year,
       CAST(count(c.claim_id) AS BIGINT) AS high_risk_fill_count,
       count(c.claim_id) > 0 AS in_numerator
FROM full_year_2024 m
LEFT JOIN claims_ok c ON c.member_id = m.member_id AND year(c.fill_date) = 2024
                     AND c.is_high_risk_elderly
WHERE 2024 - m.birth_year >= 65
GROUP BY m.member_id, m.contract_id
