-- Contract summary over the fact fragment.
summary_counts AS (
    SELECT contract_id, measure_code, measurement_year, count(*) AS den,
           count(*) FILTER (WHERE in_numerator) AS num, count(*) FILTER (WHERE excluded) AS exc
    FROM fact GROUP BY ALL
),
summary AS (
    SELECT c.contract_id, c.measure_code, c.measurement_year,
           CAST(c.den AS BIGINT) AS denominator_count, CAST(c.num AS BIGINT) AS numerator_count,
           CAST(c.exc AS BIGINT) AS excluded_count,
           CAST(((20000 * c.num + c.den) // (2 * c.den)) / 10000.0 AS DECIMAL(7,4)) AS measure_rate,
           d.cut_point_2, d.cut_point_3, d.cut_point_4, d.cut_point_5,
           d.star_rating_direction AS direction
    FROM summary_counts c LEFT JOIN definitions_current d
      ON d.measure_code = c.measure_code AND d.measurement_year = c.measurement_year
),
summary_rated AS (
    SELECT *, CAST(CASE WHEN cut_point_2 IS NULL OR cut_point_3 IS NULL OR cut_point_4 IS NULL
                           OR cut_point_5 IS NULL OR direction IS NULL THEN NULL
                         WHEN direction = 'LOWER_IS_BETTER'
                         THEN 1 + CAST(measure_rate <= cut_point_2 AS INT) + CAST(measure_rate <= cut_point_3 AS INT)
                                + CAST(measure_rate <= cut_point_4 AS INT) + CAST(measure_rate <= cut_point_5 AS INT)
                         ELSE 1 + CAST(measure_rate >= cut_point_2 AS INT) + CAST(measure_rate >= cut_point_3 AS INT)
                                + CAST(measure_rate >= cut_point_4 AS INT) + CAST(measure_rate >= cut_point_5 AS INT)
                    END AS DECIMAL(3,1)) AS estimated_star_rating
    FROM summary
)
