-- Summed counts and unweighted mean rate and stars by measure domain and year.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
labels AS (
    SELECT * FROM (
        SELECT s.measure_code, s.measurement_year, d.measure_domain,
               row_number() OVER (PARTITION BY s.measure_code, s.measurement_year
                                  ORDER BY d.measurement_year DESC, d.effective_start_date DESC,
                                           d.measure_version DESC) AS rn
        FROM (SELECT DISTINCT measure_code, measurement_year FROM summary_rated) s
        JOIN measure_definitions d ON d.measure_code = s.measure_code
                                  AND d.measurement_year <= s.measurement_year) WHERE rn = 1
)
SELECT l.measure_domain, s.measurement_year, CAST(count(*) AS BIGINT) AS contracts,
       CAST(sum(s.denominator_count) AS BIGINT) AS total_denominator,
       CAST(sum(s.numerator_count) AS BIGINT) AS total_numerator,
       CAST(sum(s.excluded_count) AS BIGINT) AS total_excluded,
       CAST(sum(s.measure_rate) AS DOUBLE) / nullif(count(s.measure_rate), 0) AS avg_measure_rate,
       CAST(sum(s.estimated_star_rating) AS DOUBLE) / nullif(count(s.estimated_star_rating), 0) AS avg_star_rating
FROM summary_rated s LEFT JOIN labels l USING (measure_code, measurement_year)
GROUP BY l.measure_domain, s.measurement_year
