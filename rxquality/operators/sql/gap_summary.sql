-- Listed open-gap counts per contract, or a suppression marker.
WITH RECURSIVE {{curated}}, {{fact}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id
                                 ORDER BY risk_score DESC, member_id, measure_code) AS gap_rank
    FROM fact WHERE measurement_year = 2024 AND gap_status = 'OPEN' AND risk_score >= 0.000
),
agg AS (
    SELECT contract_id, count(DISTINCT member_id) AS members, count(*) AS total_gaps,
           count(*) FILTER (WHERE risk_score >= 0.750) AS high_risk,
           count(*) FILTER (WHERE risk_score >= 0.500 AND risk_score < 0.750) AS medium_risk
    FROM ranked WHERE gap_rank <= 100 GROUP BY contract_id
)
SELECT contract_id, CAST(members AS BIGINT) AS members, members < 11 AS suppressed,
       CAST(CASE WHEN members >= 11 THEN total_gaps END AS BIGINT) AS total_gaps,
       CAST(CASE WHEN members >= 11 THEN high_risk END AS BIGINT) AS high_risk,
       CAST(CASE WHEN members >= 11 THEN medium_risk END AS BIGINT) AS medium_risk
FROM agg
