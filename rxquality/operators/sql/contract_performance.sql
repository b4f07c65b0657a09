-- Reportable 2024 measure rates for all contracts (denominator at least 11).
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}}
SELECT contract_id, measure_code, measurement_year, denominator_count, numerator_count,
       excluded_count, measure_rate, estimated_star_rating
FROM summary_rated
WHERE measurement_year = 2024 AND denominator_count >= 11
