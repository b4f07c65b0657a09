-- Risk metrics per contract and year, each at its own table's grain.
WITH RECURSIVE {{curated}}, {{fact}},
iv AS (SELECT member_id, y, count(*) AS n FROM interventions_clean GROUP BY ALL),
profile AS (
    SELECT f.member_id, f.measurement_year, any_value(f.contract_id) AS contract_id,
           max(f.risk_score) AS overall_risk_score, count(*) FILTER (WHERE f.gap_status = 'OPEN') AS open_gaps
    FROM fact f GROUP BY f.member_id, f.measurement_year
),
p AS (
    SELECT pr.contract_id, pr.measurement_year, count(*) AS members,
           CAST(sum(pr.overall_risk_score) AS DOUBLE) / count(pr.overall_risk_score) AS avg_overall_risk, sum(pr.open_gaps) AS total_open_gaps,
           sum(coalesce(iv.n, 0)) AS total_interventions
    FROM profile pr LEFT JOIN iv ON iv.member_id = pr.member_id AND iv.y = pr.measurement_year
    GROUP BY ALL
),
f AS (SELECT contract_id, measurement_year, CAST(sum(pdc_value) AS DOUBLE) / nullif(count(pdc_value), 0) AS avg_pdc_value,
             CAST(sum(risk_score) AS DOUBLE) / nullif(count(risk_score), 0) AS avg_fact_risk FROM fact GROUP BY ALL)
SELECT p.contract_id, p.measurement_year, CAST(p.members AS BIGINT) AS members, p.avg_overall_risk,
       CAST(p.total_open_gaps AS BIGINT) AS total_open_gaps, CAST(p.total_interventions AS BIGINT) AS total_interventions,
       f.avg_pdc_value, f.avg_fact_risk
FROM p LEFT JOIN f USING (contract_id, measurement_year)
