-- analyst_007's outreach list (ANALYST role): top open gaps in granted contracts with the first action.
WITH RECURSIVE {{curated}}, {{fact}}, {{recommendations}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY risk_score DESC, member_id, measure_code) AS gap_rank
    FROM fact WHERE measurement_year = 2024 AND gap_status = 'OPEN' AND risk_score >= 0.000
),
kept AS (SELECT * FROM ranked WHERE gap_rank <= 100),
visible AS (SELECT contract_id FROM kept GROUP BY contract_id HAVING count(DISTINCT member_id) >= 11),
granted AS (
    SELECT DISTINCT upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id
    FROM contract_user_access_map
    WHERE lower(regexp_replace(username, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'analyst_007'
),
first_action AS (SELECT member_id, recommendation_type FROM recommendations
                 WHERE measurement_year = 2024 AND recommendation_rank = 1)
SELECT k.contract_id, CAST(k.gap_rank AS INTEGER) AS gap_rank, 'MBR***' || right(k.member_id, 4) AS member_id,
       k.measure_code, k.risk_score, a.recommendation_type AS first_action
FROM kept k LEFT JOIN first_action a USING (member_id)
WHERE k.contract_id IN (SELECT contract_id FROM visible) AND k.contract_id IN (SELECT contract_id FROM granted)
