-- Raw claim rows failing each declared rule (NULL tests fail), as of 2024-12-31.
WITH {{curated}},
t AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT coalesce(length(ndc) = 11, false)) AS f1,
           count(*) FILTER (WHERE NOT coalesce(days_supply BETWEEN 1 AND 365, false)) AS f2,
           count(*) FILTER (WHERE NOT coalesce(fill_date <= DATE '2024-12-31', false)) AS f3,
           count(*) FILTER (WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members_ok)) AS f4
    FROM raw_pharmacy_claims
)
SELECT rule_name, severity, CAST(failed AS BIGINT) AS failed_rows, CAST(total AS BIGINT) AS checked_rows
FROM t, LATERAL (VALUES ('valid_ndc_length', 'HIGH', f1), ('positive_days_supply', 'HIGH', f2),
                        ('fill_date_not_future', 'CRITICAL', f3), ('member_id_exists', 'HIGH', f4)) v(rule_name, severity, failed)
