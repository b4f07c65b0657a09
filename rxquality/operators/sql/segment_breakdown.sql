-- PDC_STATIN 2024 by plan, contract and total, with complementary suppression.
WITH RECURSIVE {{curated}}, {{fact}},
rows AS (SELECT contract_id, coalesce(plan_id, 'UNKNOWN') AS plan_key, in_numerator, gap_status
         FROM fact WHERE measure_code = 'PDC_STATIN' AND measurement_year = 2024),
cells AS (
    SELECT 'PLAN' AS level, contract_id, plan_key AS plan_id, count(*) AS den,
           count(*) FILTER (WHERE in_numerator) AS num, count(*) FILTER (WHERE gap_status = 'OPEN') AS open_gaps
    FROM rows GROUP BY contract_id, plan_key
    UNION ALL
    SELECT 'CONTRACT', contract_id, NULL, count(*), count(*) FILTER (WHERE in_numerator),
           count(*) FILTER (WHERE gap_status = 'OPEN') FROM rows GROUP BY contract_id
    UNION ALL
    SELECT 'TOTAL', NULL, NULL, count(*), count(*) FILTER (WHERE in_numerator),
           count(*) FILTER (WHERE gap_status = 'OPEN') FROM rows
),
marked AS (
    SELECT *, den < 11 AS primary_hidden,
           CASE WHEN level = 'PLAN' THEN contract_id ELSE '' END AS parent,
           CASE WHEN level = 'PLAN' THEN plan_id ELSE contract_id END AS child
    FROM cells
),
ranked AS (
    SELECT *, sum(CAST(primary_hidden AS INT)) OVER (PARTITION BY level, parent) AS hidden_siblings,
           row_number() OVER (PARTITION BY level, parent, primary_hidden ORDER BY den, child) AS visible_rank
    FROM marked
),
final AS (
    SELECT *, primary_hidden OR (level <> 'TOTAL' AND NOT primary_hidden AND hidden_siblings = 1
                                 AND visible_rank = 1) AS suppressed
    FROM ranked
)
SELECT level, contract_id, plan_id,
       CAST(CASE WHEN NOT suppressed THEN den END AS BIGINT) AS denominator_count,
       CAST(CASE WHEN NOT suppressed THEN num END AS BIGINT) AS numerator_count,
       CAST(CASE WHEN NOT suppressed THEN ((20000 * num + den) // (2 * den)) / 10000.0 END AS DECIMAL(7,4)) AS measure_rate,
       CAST(CASE WHEN NOT suppressed THEN open_gaps END AS BIGINT) AS open_gaps,
       suppressed
FROM final
