-- Top 100 open 2024 gaps per contract by risk; contracts listing under 11 members dropped.
WITH RECURSIVE {{curated}}, {{fact}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id
                                 ORDER BY risk_score DESC, member_id, measure_code) AS gap_rank
    FROM fact WHERE measurement_year = 2024 AND gap_status = 'OPEN' AND risk_score >= 0.000
),
kept AS (SELECT * FROM ranked WHERE gap_rank <= 100),
visible AS (SELECT contract_id FROM kept GROUP BY contract_id HAVING count(DISTINCT member_id) >= 11)
SELECT contract_id, CAST(gap_rank AS INTEGER) AS gap_rank, member_id, measure_code, risk_score,
       gap_status, gap_detected_date, evidence_summary
FROM kept WHERE contract_id IN (SELECT contract_id FROM visible)
