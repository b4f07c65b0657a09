-- Rate and stars with 10 more gaps closed, per contract, measure and year.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
proj AS (
    SELECT *, least(greatest(CASE WHEN direction = 'LOWER_IS_BETTER' THEN numerator_count - 10
                                  ELSE numerator_count + 10 END, 0), denominator_count) AS pn
    FROM summary_rated WHERE direction IS NOT NULL
),
rated AS (
    SELECT *, CAST(CASE WHEN denominator_count > 0 THEN ((20000 * pn + denominator_count)
                   // (2 * denominator_count)) / 10000.0 END AS DECIMAL(7,4)) AS pr
    FROM proj
),
starred AS (
    SELECT *, CAST(CASE WHEN cut_point_2 IS NULL OR cut_point_3 IS NULL OR cut_point_4 IS NULL
                          OR cut_point_5 IS NULL OR pr IS NULL THEN NULL
                        WHEN direction = 'LOWER_IS_BETTER'
                        THEN 1 + CAST(pr <= cut_point_2 AS INT) + CAST(pr <= cut_point_3 AS INT)
                               + CAST(pr <= cut_point_4 AS INT) + CAST(pr <= cut_point_5 AS INT)
                        ELSE 1 + CAST(pr >= cut_point_2 AS INT) + CAST(pr >= cut_point_3 AS INT)
                               + CAST(pr >= cut_point_4 AS INT) + CAST(pr >= cut_point_5 AS INT)
                   END AS DECIMAL(3,1)) AS ps
    FROM rated
)
SELECT contract_id, measure_code, measurement_year, CAST(pn AS BIGINT) AS projected_numerator,
       pr AS projected_rate, ps AS projected_star_rating,
       CAST(ps - estimated_star_rating AS DECIMAL(3,1)) AS star_gain
FROM starred
