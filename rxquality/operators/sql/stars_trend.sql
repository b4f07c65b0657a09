-- Yearly rate and stars with the change from the previous returned year; small years blanked.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
blanked AS (
    SELECT contract_id, measure_code, measurement_year,
           denominator_count IS NULL OR denominator_count < 11 AS suppressed,
           CASE WHEN denominator_count >= 11 THEN denominator_count END AS denominator_count,
           CASE WHEN denominator_count >= 11 THEN measure_rate END AS measure_rate,
           CASE WHEN denominator_count >= 11 THEN estimated_star_rating END AS estimated_star_rating
    FROM summary_rated WHERE measurement_year BETWEEN 2022 AND 2024
)
SELECT contract_id, measure_code, measurement_year, denominator_count, measure_rate,
       estimated_star_rating,
       CAST(measure_rate - lag(measure_rate) OVER (PARTITION BY contract_id, measure_code
                                                   ORDER BY measurement_year) AS DECIMAL(8,4)) AS rate_change,
       suppressed
FROM blanked
