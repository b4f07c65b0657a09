-- Adherence rates by the pharmacy that dispensed most of each member's list fills.
WITH RECURSIVE {{curated}}, {{fact}},
fills AS (
    SELECT member_id, y, regexp_replace(pharmacy_npi, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS npi,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_y
),
per_npi AS (
    SELECT member_id, measure_code, y, npi, count(*) AS n FROM fills
    WHERE measure_code IS NOT NULL AND npi IS NOT NULL AND npi <> '' GROUP BY ALL
),
attributed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, measure_code, y
                                                ORDER BY n DESC, npi) AS rn FROM per_npi) WHERE rn = 1
),
agg AS (
    SELECT a.npi AS pharmacy_npi, f.measure_code, f.measurement_year, count(*) AS members,
           count(*) FILTER (WHERE f.in_numerator) AS num
    FROM fact f JOIN attributed a
      ON a.member_id = f.member_id AND a.measure_code = f.measure_code AND a.y = f.measurement_year
    GROUP BY ALL
)
SELECT pharmacy_npi, measure_code, measurement_year, CAST(members AS BIGINT) AS members,
       CAST(CASE WHEN members >= 11 THEN num END AS BIGINT) AS numerator_count,
       CAST(CASE WHEN members >= 11 THEN ((20000 * num + members) // (2 * members)) / 10000.0 END AS DECIMAL(7,4)) AS measure_rate,
       members < 11 AS suppressed
FROM agg
