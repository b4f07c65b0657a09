-- Covered days of 2024 per member and adherence list, by a recursive walk over the fills.
WITH RECURSIVE {{curated}},
listed AS (
    SELECT member_id, claim_id, fill_date, days_supply,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_ok WHERE year(fill_date) = 2024
),
fills AS (
    SELECT member_id, measure_code, days_supply,
           datediff('day', DATE '2024-01-01', fill_date) AS fday,
           row_number() OVER (PARTITION BY member_id, measure_code ORDER BY fill_date, claim_id) AS rn
    FROM listed WHERE measure_code IS NOT NULL
),
shifted(member_id, measure_code, rn, end_day, covered) AS (
    SELECT member_id, measure_code, rn, fday + days_supply, least(fday + days_supply, 366) - fday
    FROM fills WHERE rn = 1
    UNION ALL
    SELECT f.member_id, f.measure_code, f.rn, greatest(s.end_day, f.fday) + f.days_supply,
           greatest(0, least(greatest(s.end_day, f.fday) + f.days_supply, 366)
                       - greatest(s.end_day, f.fday))
    FROM shifted s JOIN fills f
      ON f.member_id = s.member_id AND f.measure_code = s.measure_code AND f.rn = s.rn + 1
)
SELECT member_id, measure_code, 2024 AS measurement_year, CAST(count(*) AS BIGINT) AS fill_count,
       CAST(sum(covered) AS INTEGER) AS covered_days, 366 AS days_in_year
FROM shifted GROUP BY member_id, measure_code
