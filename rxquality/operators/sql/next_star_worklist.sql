-- The fewest failing members to win back for more stars in 2024, found by trying every number of them.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
failing AS (
    SELECT contract_id, measure_code, measurement_year, member_id, risk_score,
           row_number() OVER (PARTITION BY contract_id, measure_code ORDER BY risk_score DESC, member_id) AS contact_rank,
           count(*) OVER (PARTITION BY contract_id, measure_code) AS n
    FROM fact WHERE measurement_year = 2024 AND NOT compliance_flag AND NOT excluded
),
tried AS (
    SELECT s.*, f.contact_rank AS gained, numerator_count + CASE WHEN direction = 'LOWER_IS_BETTER' THEN -f.contact_rank ELSE f.contact_rank END AS passed
    FROM summary_rated s JOIN failing f USING (contract_id, measure_code, measurement_year) WHERE estimated_star_rating IS NOT NULL
),
rated AS (SELECT *, CAST(((20000 * passed + denominator_count) // (2 * denominator_count)) / 10000.0 AS DECIMAL(7,4)) AS r FROM tried),
starred AS (
    SELECT *, CASE WHEN direction = 'LOWER_IS_BETTER'
                   THEN 1 + CAST(r <= cut_point_2 AS INT) + CAST(r <= cut_point_3 AS INT) + CAST(r <= cut_point_4 AS INT) + CAST(r <= cut_point_5 AS INT)
                   ELSE 1 + CAST(r >= cut_point_2 AS INT) + CAST(r >= cut_point_3 AS INT) + CAST(r >= cut_point_4 AS INT) + CAST(r >= cut_point_5 AS INT)
              END AS stars
    FROM rated
),
needed AS (SELECT contract_id, measure_code, min(gained) AS gaps_needed, arg_min(stars, gained) AS stars
           FROM starred WHERE stars > estimated_star_rating GROUP BY ALL)
SELECT f.contract_id, f.measure_code, f.measurement_year, f.contact_rank, f.member_id, f.risk_score, n.gaps_needed, n.stars AS target_star_rating
FROM failing f JOIN needed n ON n.contract_id = f.contract_id AND n.measure_code = f.measure_code AND f.contact_rank <= n.gaps_needed
