-- OPEN rows over denominator rows per contract, measure and year.
WITH RECURSIVE {{curated}}, {{fact}}
SELECT contract_id, measure_code, measurement_year,
       CAST(count(*) FILTER (WHERE gap_status = 'OPEN') AS BIGINT) AS open_rows,
       CAST(count(*) FILTER (WHERE in_denominator) AS BIGINT) AS denominator_rows,
       CASE WHEN count(*) FILTER (WHERE in_denominator) > 0
            THEN count(*) FILTER (WHERE gap_status = 'OPEN') * 1.0 / count(*) FILTER (WHERE in_denominator) END AS gap_rate
FROM fact GROUP BY ALL
