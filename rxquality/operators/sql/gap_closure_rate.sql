-- One minus the rate per contract, measure and year, half-up to four places.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}}
SELECT contract_id, measure_code, measurement_year,
       CAST(CASE WHEN denominator_count > 0 THEN
            ((20000 * (denominator_count - numerator_count) + denominator_count)
             // (2 * denominator_count)) / 10000.0 END AS DECIMAL(7,4)) AS gap_closure_rate
FROM summary_rated
