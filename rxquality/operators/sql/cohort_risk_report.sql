-- High-risk members by region, age band, gender and subsidy; a lone small segment hides the next smallest too.
WITH RECURSIVE {{curated}}, {{fact}}, {{profile}},
people AS (
    SELECT p.measurement_year, p.priority_tier, p.overall_risk_score, m.state_code, m.gender_code, m.low_income_subsidy_code,
           CASE WHEN p.measurement_year - m.birth_year < 65 THEN '<65' WHEN p.measurement_year - m.birth_year <= 69 THEN '65-69'
                WHEN p.measurement_year - m.birth_year <= 74 THEN '70-74' WHEN p.measurement_year - m.birth_year <= 79 THEN '75-79'
                ELSE '80+' END AS age_band
    FROM profile p JOIN members_clean m ON m.member_id = p.member_id
),
long AS (
    SELECT *, 'REGION' AS dimension, state_code AS value FROM people
    UNION ALL SELECT *, 'AGE_BAND', age_band FROM people
    UNION ALL SELECT *, 'GENDER', gender_code FROM people
    UNION ALL SELECT *, 'SUBSIDY', low_income_subsidy_code FROM people
),
counted AS (
    SELECT measurement_year, dimension, coalesce(nullif(value, ''), 'UNKNOWN') AS segment, count(*) AS n,
           count(*) FILTER (WHERE priority_tier = 'HIGH') AS high, avg(CAST(overall_risk_score AS DOUBLE)) AS risk
    FROM long GROUP BY ALL
),
hidden AS (
    SELECT *, n < 11 OR (count(*) FILTER (WHERE n < 11) OVER (PARTITION BY measurement_year, dimension) = 1
                         AND row_number() OVER (PARTITION BY measurement_year, dimension, n < 11 ORDER BY n, segment) = 1) AS suppressed
    FROM counted
)
SELECT measurement_year, dimension, segment, CASE WHEN NOT suppressed THEN n END AS members,
       CASE WHEN NOT suppressed THEN high END AS high_risk_members, CASE WHEN NOT suppressed THEN high / n END AS high_risk_share,
       CASE WHEN NOT suppressed THEN risk END AS mean_risk, suppressed
FROM hidden
