-- Yearly changes of each contract's measure rate, by members who stayed, joined and left.
WITH RECURSIVE {{curated}}, {{fact}},
pairs AS (
    SELECT coalesce(a.contract_id, b.contract_id) AS contract_id, coalesce(a.measure_code, b.measure_code) AS measure_code,
           coalesce(a.measurement_year, b.measurement_year + 1) AS measurement_year, a.in_numerator AS now, b.in_numerator AS before
    FROM fact a FULL JOIN fact b ON b.member_id = a.member_id AND b.contract_id = a.contract_id AND b.measure_code = a.measure_code
                                AND b.measurement_year = a.measurement_year - 1
),
counted AS (
    SELECT contract_id, measure_code, measurement_year, count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL) AS stayers,
           count(*) FILTER (WHERE before IS NULL) AS joiners, count(*) FILTER (WHERE now IS NULL) AS leavers,
           avg(CAST(before AS INT)) AS prior_rate, avg(CAST(now AS INT)) AS rate,
           avg(CAST(now AS INT)) FILTER (WHERE before IS NOT NULL) AS stayed_now,
           avg(CAST(before AS INT)) FILTER (WHERE now IS NOT NULL) AS stayed_before
    FROM pairs GROUP BY ALL
),
marked AS (SELECT *, stayers BETWEEN 1 AND 10 OR joiners BETWEEN 1 AND 10 OR leavers BETWEEN 1 AND 10 AS suppressed
           FROM counted WHERE rate IS NOT NULL AND prior_rate IS NOT NULL)
SELECT contract_id, measure_code, measurement_year, CASE WHEN NOT suppressed THEN stayers END AS stayers,
       CASE WHEN NOT suppressed THEN joiners END AS joiners, CASE WHEN NOT suppressed THEN leavers END AS leavers,
       CASE WHEN NOT suppressed THEN prior_rate END AS prior_rate, CASE WHEN NOT suppressed THEN rate END AS rate,
       CASE WHEN NOT suppressed THEN stayed_now - stayed_before END AS stayer_effect,
       CASE WHEN NOT suppressed THEN rate - stayed_now END AS joiner_effect,
       CASE WHEN NOT suppressed THEN stayed_before - prior_rate END AS leaver_effect, suppressed
FROM marked
