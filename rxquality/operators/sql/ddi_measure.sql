-- Anticoagulant users, 2024, and their overlapping NSAID supply pairs (brute-force pairs).
WITH {{curated}},
a AS (SELECT member_id, fill_date AS s, fill_date + days_supply AS e FROM claims_ok
      WHERE therapeutic_class = 'ANTICOAGULANT' AND year(fill_date) = 2024),
b AS (SELECT member_id, fill_date AS s, fill_date + days_supply AS e FROM claims_ok
      WHERE therapeutic_class = 'NSAID' AND year(fill_date) = 2024),
pairs AS (
    SELECT a.member_id, count(b.member_id) AS n
    FROM a LEFT JOIN b ON a.member_id = b.member_id AND a.s < b.e AND b.s < a.e
    GROUP BY a.member_id
)
SELECT m.member_id, m.contract_id, 2024 AS measurement_year,
       CAST(p.n AS BIGINT) AS overlap_pairs, p.n > 0 AS in_numerator
FROM full_year_2024 m JOIN pairs p USING (member_id)
