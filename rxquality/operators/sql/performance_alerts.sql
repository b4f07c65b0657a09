-- Year-over-year declines beyond 0.1000 and rates worse than the 2-star cut.
WITH RECURSIVE {{curated}}, {{fact}}, {{summary}},
yoy AS (
    SELECT *, CAST(measure_rate - lag(measure_rate) OVER (PARTITION BY contract_id, measure_code
                                                          ORDER BY measurement_year) AS DECIMAL(8,4)) AS yoy_rate_change
    FROM summary_rated
)
SELECT contract_id, measure_code, measurement_year, alert_type, measure_rate, yoy_rate_change
FROM yoy, LATERAL (VALUES
    ('RATE_DECLINE', (direction = 'HIGHER_IS_BETTER' AND yoy_rate_change < -0.1000)
                     OR (direction = 'LOWER_IS_BETTER' AND yoy_rate_change > 0.1000)),
    ('BELOW_2_STAR', (direction = 'HIGHER_IS_BETTER' AND measure_rate < cut_point_2)
                     OR (direction = 'LOWER_IS_BETTER' AND measure_rate > cut_point_2))) v(alert_type, fire)
WHERE fire
