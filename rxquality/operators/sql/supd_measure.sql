-- Statin use in persons with diabetes, 2024.
WITH {{curated}}
SELECT m.member_id, m.contract_id, 2024 AS measurement_year,
       CAST(count(DISTINCT c.fill_date) FILTER (WHERE c.therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA', 'INSULIN')) AS BIGINT) AS diabetes_fill_dates,
       coalesce(bool_or(c.therapeutic_class = 'STATIN'), false) AS in_numerator
FROM full_year_2024 m
JOIN claims_ok c ON c.member_id = m.member_id AND year(c.fill_date) = 2024
GROUP BY m.member_id, m.contract_id
HAVING count(DISTINCT c.fill_date) FILTER (WHERE c.therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA', 'INSULIN')) >= 2
