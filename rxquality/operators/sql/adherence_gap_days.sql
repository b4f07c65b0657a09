-- Uncovered days and the longest uncovered run of 2024 per member and list (recursive walk).
WITH RECURSIVE {{curated}},
listed AS (
    SELECT member_id, claim_id, fill_date, days_supply,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_ok
    WHERE year(fill_date) = 2024 AND member_id IN (SELECT member_id FROM members_ok)
),
fills AS (
    SELECT member_id, measure_code, days_supply, datediff('day', DATE '2024-01-01', fill_date) AS fday,
           row_number() OVER (PARTITION BY member_id, measure_code ORDER BY fill_date, claim_id) AS rn
    FROM listed WHERE measure_code IS NOT NULL
),
walk(member_id, measure_code, rn, start_day, end_day) AS (
    SELECT member_id, measure_code, rn, fday, fday + days_supply FROM fills WHERE rn = 1
    UNION ALL
    SELECT f.member_id, f.measure_code, f.rn, greatest(w.end_day, f.fday), greatest(w.end_day, f.fday) + f.days_supply
    FROM walk w JOIN fills f ON f.member_id = w.member_id AND f.measure_code = w.measure_code AND f.rn = w.rn + 1
),
g AS (
    SELECT *, greatest(0, least(start_day, 366) - least(coalesce(lag(end_day) OVER (PARTITION BY member_id, measure_code ORDER BY rn), 0), 366)) AS gap_before,
           greatest(0, least(end_day, 366) - start_day) AS covered
    FROM walk
)
SELECT member_id, measure_code, 2024 AS measurement_year, CAST(sum(covered) AS INTEGER) AS covered_days,
       CAST(366 - sum(covered) AS INTEGER) AS uncovered_days,
       CAST(greatest(max(gap_before), greatest(0, 366 - least(max(end_day), 366))) AS INTEGER) AS longest_gap_days
FROM g GROUP BY member_id, measure_code
