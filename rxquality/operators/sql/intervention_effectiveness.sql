-- Recovery in the year after a failed measure, by completed intervention of that year.
WITH RECURSIVE {{curated}}, {{fact}},
cases AS (
    SELECT a.member_id, a.measure_code, a.measurement_year + 1 AS y, b.compliance_flag AS recovered
    FROM fact a JOIN fact b ON b.member_id = a.member_id AND b.measure_code = a.measure_code AND b.measurement_year = a.measurement_year + 1
    WHERE NOT a.compliance_flag
),
done AS (SELECT DISTINCT member_id, y, coalesce(nullif(intervention_type, ''), 'UNKNOWN') AS kind FROM interventions_clean WHERE outcome = 'COMPLETED'),
counted AS (
    SELECT c.measure_code, coalesce(d.kind, 'NONE') AS intervention_type, count(DISTINCT c.member_id) AS n, count(*) AS cases,
           count(*) FILTER (WHERE c.recovered) AS good
    FROM cases c LEFT JOIN done d ON d.member_id = c.member_id AND d.y = c.y GROUP BY ALL
)
SELECT c.measure_code, c.intervention_type, CASE WHEN c.n >= 11 THEN c.n END AS members, CASE WHEN c.n >= 11 THEN c.cases END AS cases,
       CASE WHEN c.n >= 11 THEN c.good END AS recovered_cases, CASE WHEN c.n >= 11 THEN c.good / c.cases END AS recovery_rate,
       CASE WHEN c.n >= 11 AND o.n >= 11 THEN c.good / c.cases - o.good / o.cases END AS lift, c.n < 11 AS suppressed
FROM counted c LEFT JOIN counted o ON o.measure_code = c.measure_code AND o.intervention_type = 'NONE'
