-- Unrounded change from the nearest earlier year of each contract and measure series.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}}
SELECT contract_id, measure_code, measurement_year, measure_rate,
       CAST(measure_rate - lag(measure_rate) OVER (PARTITION BY contract_id, measure_code
                                                   ORDER BY measurement_year) AS DECIMAL(8,4)) AS yoy_rate_change
FROM summary_rated
