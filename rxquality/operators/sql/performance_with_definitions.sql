-- Summary rows labelled by the latest definition not after the row's year.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
labels AS (
    SELECT * FROM (
        SELECT s.measure_code, s.measurement_year, d.measure_name, d.measure_domain,
               d.star_rating_direction, d.spec_confirmed,
               row_number() OVER (PARTITION BY s.measure_code, s.measurement_year
                                  ORDER BY d.measurement_year DESC, d.effective_start_date DESC,
                                           d.measure_version DESC) AS rn
        FROM (SELECT DISTINCT measure_code, measurement_year FROM summary_rated) s
        JOIN measure_definitions d ON d.measure_code = s.measure_code
                                  AND d.measurement_year <= s.measurement_year) WHERE rn = 1
)
SELECT s.contract_id, s.measure_code, s.measurement_year, s.measure_rate, s.estimated_star_rating,
       l.measure_name, l.measure_domain, l.star_rating_direction, l.spec_confirmed
FROM summary_rated s LEFT JOIN labels l
  ON l.measure_code = s.measure_code AND l.measurement_year = s.measurement_year
