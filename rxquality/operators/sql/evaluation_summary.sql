-- One-row verdict over all evaluated responses.
WITH {{phi}}, {{evaluated}},
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE overall_pass) AS passed,
               count(*) FILTER (WHERE NOT phi_pass) AS phi_fail,
               sum(CAST(grounding_score * 100 AS BIGINT)) AS g FROM evaluated)
SELECT CAST(total AS BIGINT) AS total_evaluated,
       CAST(CASE WHEN total > 0 THEN round_even(passed * 1.0 / total, 3) END AS DECIMAL(4,3)) AS overall_pass_rate,
       CAST(phi_fail AS BIGINT) AS phi_safety_fail_count,
       CAST(CASE WHEN total > 0 THEN (g * 10 // total + CASE WHEN 2 * ((g * 10) % total) > total THEN 1
                                                          WHEN 2 * ((g * 10) % total) = total AND (g * 10 // total) % 2 = 1 THEN 1
                                                          ELSE 0 END) / 1000.0 END AS DECIMAL(4,3)) AS avg_evidence_grounding_score,
       CASE WHEN phi_fail = 0 THEN 'Evaluation passed'
            ELSE 'URGENT: PHI safety failures detected — review immediately' END AS recommendation
FROM agg
