-- Supply inside 2024 over days in 2024 per member and list, capped at 1, half-up 3 places.
WITH {{curated}},
listed AS (
    SELECT member_id, least(days_supply, datediff('day', fill_date, DATE '2025-01-01')) AS clipped,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_ok WHERE year(fill_date) = 2024
)
SELECT member_id, measure_code, 2024 AS measurement_year, CAST(sum(clipped) AS BIGINT) AS supply_days,
       CAST(((2000 * least(sum(clipped), 366) + 366) // 732) / 1000.0 AS DECIMAL(5,3)) AS pdc_simple
FROM listed WHERE measure_code IS NOT NULL GROUP BY member_id, measure_code
