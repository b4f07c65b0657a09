-- Each member's result per measure and year with the change from the previous year present.
WITH RECURSIVE {{curated}}, {{fact}},
h AS (
    SELECT member_id, contract_id, measure_code, measurement_year, compliance_flag,
           lag(compliance_flag) OVER (PARTITION BY member_id, measure_code ORDER BY measurement_year) AS previous_compliance
    FROM fact
)
SELECT *, CASE WHEN previous_compliance IS NULL THEN 'NEW'
               WHEN previous_compliance AND NOT compliance_flag THEN 'SLIPPED'
               WHEN NOT previous_compliance AND compliance_flag THEN 'RECOVERED'
               ELSE 'SAME' END AS change
FROM h
