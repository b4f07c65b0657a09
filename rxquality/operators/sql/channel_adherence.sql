-- Adherence by the channel that dispensed most of a member's fills on the measure's list.
WITH RECURSIVE {{curated}}, {{fact}},
served AS (
    SELECT l.member_id, l.measure_code, l.y, c.pharmacy_npi,
           coalesce(nullif(upper(regexp_replace(p.dispensing_channel, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')), ''), 'UNKNOWN') AS channel
    FROM pdc_listed l JOIN claims_ok c ON c.claim_id = l.claim_id LEFT JOIN raw_pharmacies p ON p.pharmacy_npi = c.pharmacy_npi
    WHERE l.measure_code IS NOT NULL
),
picked AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, measure_code, y ORDER BY n DESC, channel) AS rn
    FROM (SELECT member_id, measure_code, y, channel, count(*) AS n FROM served GROUP BY ALL)
),
counted AS (
    SELECT p.channel AS dispensing_channel, f.measure_code, f.measurement_year, count(*) AS n, count(*) FILTER (WHERE in_numerator) AS num
    FROM fact f JOIN picked p ON p.rn = 1 AND p.member_id = f.member_id AND p.measure_code = f.measure_code AND p.y = f.measurement_year
    GROUP BY ALL
)
SELECT dispensing_channel, measure_code, measurement_year, CASE WHEN n >= 11 THEN n END AS members,
       CASE WHEN n >= 11 THEN num END AS numerator_count,
       CASE WHEN n >= 11 THEN CAST(((20000 * num + n) // (2 * n)) / 10000.0 AS DECIMAL(7,4)) END AS measure_rate, n < 11 AS suppressed
FROM counted
