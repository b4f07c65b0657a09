-- Contract results of a year under the definitions of the next.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
passing AS (
    SELECT m.contract_id, p.measure_code, p.y, count(*) FILTER (WHERE p.covered >= coalesce(d.pdc_threshold, 0.800) * p.ndays) AS n
    FROM pdc_cov p JOIN members_y m ON m.member_id = p.member_id AND m.y = p.y
    JOIN definitions_current d ON d.measure_code = p.measure_code AND d.measurement_year = p.y + 1 GROUP BY ALL
),
restated AS (
    SELECT s.*, o.measure_version AS from_version, d.measure_version AS to_version, d.star_rating_direction AS way,
           d.cut_point_2 AS c2, d.cut_point_3 AS c3, d.cut_point_4 AS c4, d.cut_point_5 AS c5,
           CASE WHEN s.measure_code LIKE 'PDC%' THEN coalesce(p.n, 0) ELSE s.numerator_count END AS num
    FROM summary_rated s JOIN definitions_current d ON d.measure_code = s.measure_code AND d.measurement_year = s.measurement_year + 1
    LEFT JOIN definitions_current o ON o.measure_code = s.measure_code AND o.measurement_year = s.measurement_year
    LEFT JOIN passing p ON p.contract_id = s.contract_id AND p.measure_code = s.measure_code AND p.y = s.measurement_year
),
rated AS (SELECT *, CAST(((20000 * num + denominator_count) // (2 * denominator_count)) / 10000.0 AS DECIMAL(7,4)) AS rate FROM restated),
starred AS (
    SELECT *, CAST(CASE WHEN c2 IS NULL OR c3 IS NULL OR c4 IS NULL OR c5 IS NULL OR way IS NULL THEN NULL
                        WHEN way = 'LOWER_IS_BETTER' THEN 1 + CAST(rate <= c2 AS INT) + CAST(rate <= c3 AS INT) + CAST(rate <= c4 AS INT) + CAST(rate <= c5 AS INT)
                        ELSE 1 + CAST(rate >= c2 AS INT) + CAST(rate >= c3 AS INT) + CAST(rate >= c4 AS INT) + CAST(rate >= c5 AS INT) END AS DECIMAL(3,1)) AS stars
    FROM rated
)
SELECT contract_id, measure_code, measurement_year, from_version, to_version, measure_rate, num AS restated_numerator, rate AS restated_rate,
       estimated_star_rating, stars AS restated_star_rating, stars - estimated_star_rating AS star_change
FROM starred
