-- Rows curation rejected, per table and failed rule, as of 2024-12-31.
WITH {{curated}},
m AS (
    SELECT * FROM members_clean
),
member_rules AS (
    SELECT 'members' AS table_name, rule_name, count(*) AS rejected_rows
    FROM m, LATERAL (VALUES
        ('enrollment_dates_logical', NOT coalesce(enrollment_end_date IS NULL OR enrollment_start_date <= enrollment_end_date, false)),
        ('contract_id_format', NOT coalesce(regexp_full_match(contract_id, 'H[0-9]{4}'), false)),
        ('birth_year_range', NOT coalesce(birth_year BETWEEN 1900 AND 2006, false))) v(rule_name, failed)
    WHERE failed GROUP BY ALL
),
claim_rules AS (
    SELECT 'pharmacy_claims' AS table_name, rule_name, count(*) AS rejected_rows
    FROM claims_clean, LATERAL (VALUES
        ('fill_date_not_future', NOT coalesce(fill_date <= DATE '2024-12-31', false)),
        ('valid_ndc_length', NOT coalesce(length(ndc) = 11, false)),
        ('positive_days_supply', NOT coalesce(days_supply BETWEEN 1 AND 365, false)),
        ('member_id_exists', member_id NOT IN (SELECT member_id FROM members_ok))) v(rule_name, failed)
    WHERE failed GROUP BY ALL
)
SELECT table_name, rule_name, CAST(rejected_rows AS BIGINT) AS rejected_rows FROM member_rules
UNION ALL
SELECT table_name, rule_name, CAST(rejected_rows AS BIGINT) FROM claim_rules
