-- The three adherence measures for 2024: full-year members with a list fill.
WITH RECURSIVE {{curated}}, {{fact}}
SELECT p.member_id, m.contract_id, p.measure_code, CAST(p.y AS INTEGER) AS measurement_year,
       CAST(p.covered AS INTEGER) AS covered_days, CAST(p.ndays AS INTEGER) AS days_in_year,
       CAST(((2000 * p.covered + p.ndays) // (2 * p.ndays)) / 1000.0 AS DECIMAL(5,3)) AS pdc_value,
       p.covered >= coalesce(d.pdc_threshold, 0.800) * p.ndays AS in_numerator
FROM pdc_cov p JOIN members_y m ON m.member_id = p.member_id AND m.y = p.y
LEFT JOIN definitions_current d ON d.measure_code = p.measure_code AND d.measurement_year = p.y
WHERE p.y = 2024
