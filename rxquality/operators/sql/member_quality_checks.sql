-- Raw member rows failing each declared rule (NULL tests fail), as of 2024-12-31.
SELECT rule_name, severity, CAST(failed AS BIGINT) AS failed_rows, CAST(total AS BIGINT) AS checked_rows
FROM (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE NOT coalesce(member_id IS NOT NULL, false)) AS f1,
           count(*) FILTER (WHERE NOT coalesce(enrollment_end_date IS NULL OR enrollment_end_date >= enrollment_start_date, false)) AS f2,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(contract_id, 'H[0-9]{4}'), false)) AS f3,
           count(*) FILTER (WHERE NOT coalesce(birth_year BETWEEN 1900 AND 2006, false)) AS f4
    FROM raw_members) t,
LATERAL (VALUES ('member_id_not_null', 'CRITICAL', f1), ('enrollment_dates_logical', 'CRITICAL', f2),
                ('contract_id_format', 'HIGH', f3), ('birth_year_range', 'HIGH', f4)) v(rule_name, severity, failed)
