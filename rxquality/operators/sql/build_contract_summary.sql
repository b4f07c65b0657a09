-- Contract, measure and year roll-up of the fact with rates and estimated stars.
WITH RECURSIVE {{curated}}, {{fact}},
counts AS (
    SELECT contract_id, measure_code, measurement_year, count(*) AS den,
           count(*) FILTER (WHERE in_numerator) AS num, count(*) FILTER (WHERE excluded) AS exc
    FROM fact GROUP BY ALL
),
rated AS (
    SELECT c.*, CAST(((20000 * num + den) // (2 * den)) / 10000.0 AS DECIMAL(7,4)) AS rate,
           d.cut_point_2, d.cut_point_3, d.cut_point_4, d.cut_point_5, d.spec_confirmed,
           d.star_rating_direction AS dir
    FROM counts c LEFT JOIN definitions_current d
      ON d.measure_code = c.measure_code AND d.measurement_year = c.measurement_year
)
SELECT md5(contract_id || '|' || measure_code || '|' || CAST(measurement_year AS VARCHAR)) AS summary_id,
       contract_id, measure_code, measurement_year,
       CAST(den AS BIGINT) AS denominator_count, CAST(num AS BIGINT) AS numerator_count,
       CAST(exc AS BIGINT) AS excluded_count, rate AS measure_rate,
       cut_point_2 AS stars_cut_point_2, cut_point_3 AS stars_cut_point_3,
       cut_point_4 AS stars_cut_point_4, cut_point_5 AS stars_cut_point_5,
       CAST(CASE WHEN cut_point_2 IS NULL OR cut_point_3 IS NULL OR cut_point_4 IS NULL
                   OR cut_point_5 IS NULL OR dir IS NULL THEN NULL
                 WHEN dir = 'LOWER_IS_BETTER'
                 THEN 1 + CAST(rate <= cut_point_2 AS INT) + CAST(rate <= cut_point_3 AS INT)
                        + CAST(rate <= cut_point_4 AS INT) + CAST(rate <= cut_point_5 AS INT)
                 ELSE 1 + CAST(rate >= cut_point_2 AS INT) + CAST(rate >= cut_point_3 AS INT)
                        + CAST(rate >= cut_point_4 AS INT) + CAST(rate >= cut_point_5 AS INT)
            END AS DECIMAL(3,1)) AS estimated_star_rating,
       spec_confirmed
FROM rated
