-- Each contract's 2024 statin adherence rate, contracts under 11 left out.
-- Coverage is computed by a recursive walk over the ordered fills (each
-- supply starts at the later of its fill day and the previous supply's end).
WITH RECURSIVE {{curated}},
fills AS (
    SELECT member_id, days_supply, datediff('day', DATE '2024-01-01', fill_date) AS fday,
           row_number() OVER (PARTITION BY member_id ORDER BY fill_date, claim_id) AS rn
    FROM claims_ok WHERE therapeutic_class = 'STATIN' AND year(fill_date) = 2024
),
shifted(member_id, rn, end_day, covered) AS (
    SELECT member_id, rn, fday + days_supply, least(fday + days_supply, 366) - fday
    FROM fills WHERE rn = 1
    UNION ALL
    SELECT f.member_id, f.rn, greatest(s.end_day, f.fday) + f.days_supply,
           greatest(0, least(greatest(s.end_day, f.fday) + f.days_supply, 366)
                       - greatest(s.end_day, f.fday))
    FROM shifted s JOIN fills f ON f.member_id = s.member_id AND f.rn = s.rn + 1
),
coverage AS (SELECT member_id, sum(covered) AS covered_days FROM shifted GROUP BY member_id),
def AS (SELECT * FROM definitions_current WHERE measure_code = 'PDC_STATIN' AND measurement_year = 2024),
results AS (
    SELECT m.contract_id,
           c.covered_days >= coalesce((SELECT pdc_threshold FROM def), 0.800) * 366 AS in_numerator
    FROM coverage c JOIN full_year_2024 m USING (member_id)
),
summary AS (
    SELECT contract_id, count(*) AS den, count(*) FILTER (WHERE in_numerator) AS num
    FROM results GROUP BY contract_id
)
SELECT contract_id,
       CAST(den AS BIGINT) AS denominator_count,
       CAST(num AS BIGINT) AS numerator_count,
       CAST(((20000 * num + den) // (2 * den)) / 10000.0 AS DECIMAL(7,4)) AS measure_rate,
       CAST(CASE WHEN d.cut_point_2 IS NULL OR d.cut_point_3 IS NULL OR d.cut_point_4 IS NULL
                   OR d.cut_point_5 IS NULL THEN NULL
                 ELSE 1 + CAST(rate >= d.cut_point_2 AS INT) + CAST(rate >= d.cut_point_3 AS INT)
                        + CAST(rate >= d.cut_point_4 AS INT) + CAST(rate >= d.cut_point_5 AS INT)
            END AS DECIMAL(3,1)) AS estimated_star_rating
FROM (SELECT *, CAST(((20000 * num + den) // (2 * den)) / 10000.0 AS DECIMAL(7,4)) AS rate
      FROM summary) s
LEFT JOIN def d ON TRUE
WHERE den >= 11
ORDER BY contract_id
