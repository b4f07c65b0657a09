-- Contracts whose open-gap rate is 2 or more sample deviations from their peers.
WITH RECURSIVE {{curated}}, {{fact}},
rates AS (
    SELECT contract_id, measure_code, measurement_year,
           count(*) FILTER (WHERE gap_status = 'OPEN') * 1.0 / count(*) FILTER (WHERE in_denominator) AS gap_rate
    FROM fact GROUP BY ALL
),
peers AS (
    SELECT *, avg(gap_rate) OVER (PARTITION BY measure_code, measurement_year) AS peer_mean,
           stddev_samp(gap_rate) OVER (PARTITION BY measure_code, measurement_year) AS peer_stddev
    FROM rates WHERE gap_rate IS NOT NULL
)
SELECT contract_id, measure_code, measurement_year, gap_rate, peer_mean, peer_stddev,
       (gap_rate - peer_mean) / peer_stddev AS z_score
FROM peers
WHERE peer_stddev IS NOT NULL AND peer_stddev <> 0 AND abs((gap_rate - peer_mean) / peer_stddev) >= 2.0
