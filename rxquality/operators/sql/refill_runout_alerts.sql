-- Members whose 2023 and 2024 list supply (shifted, recursive walk) ends within 7 days after
-- 2024-12-31 or ended within the 30 days before it.
WITH RECURSIVE {{curated}},
listed AS (
    SELECT member_id, claim_id, fill_date, days_supply,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_ok WHERE year(fill_date) IN (2023, 2024) AND fill_date <= DATE '2024-12-31'
),
fills AS (
    SELECT member_id, measure_code, fill_date, days_supply,
           datediff('day', DATE '2024-01-01', fill_date) AS fday,
           row_number() OVER (PARTITION BY member_id, measure_code ORDER BY fill_date, claim_id) AS rn
    FROM listed WHERE measure_code IS NOT NULL
),
walk(member_id, measure_code, rn, end_day) AS (
    SELECT member_id, measure_code, rn, fday + days_supply FROM fills WHERE rn = 1
    UNION ALL
    SELECT f.member_id, f.measure_code, f.rn, greatest(w.end_day, f.fday) + f.days_supply
    FROM walk w JOIN fills f ON f.member_id = w.member_id AND f.measure_code = w.measure_code AND f.rn = w.rn + 1
),
per_list AS (
    SELECT w.member_id, w.measure_code, max(w.end_day) AS end_day,
           (SELECT max(fill_date) FROM fills f WHERE f.member_id = w.member_id AND f.measure_code = w.measure_code) AS last_fill_date
    FROM walk w GROUP BY w.member_id, w.measure_code
)
SELECT p.member_id, m.contract_id, p.measure_code, p.last_fill_date,
       CAST(DATE '2024-01-01' + CAST(p.end_day - 1 AS INTEGER) AS DATE) AS supply_through,
       CAST(datediff('day', DATE '2024-12-31', CAST(DATE '2024-01-01' + CAST(p.end_day - 1 AS INTEGER) AS DATE)) AS INTEGER) AS days_left
FROM per_list p JOIN members_ok m USING (member_id)
WHERE datediff('day', DATE '2024-12-31', CAST(DATE '2024-01-01' + CAST(p.end_day - 1 AS INTEGER) AS DATE)) BETWEEN -30 AND 7
