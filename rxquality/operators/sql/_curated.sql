-- Curated layer as of 2024-12-31, shared by the oracle statements below.
members_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id
                                     ORDER BY _load_timestamp DESC NULLS LAST,
                                              contract_id DESC NULLS LAST, plan_id DESC NULLS LAST,
                                              state_code DESC NULLS LAST, birth_year DESC NULLS LAST,
                                              gender_code DESC NULLS LAST,
                                              low_income_subsidy_code DESC NULLS LAST,
                                              enrollment_start_date DESC NULLS LAST,
                                              enrollment_end_date DESC NULLS LAST,
                                              is_active DESC NULLS LAST) AS rn
        FROM raw_members) WHERE rn = 1
),
members_clean AS (
    SELECT member_id,
           upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
           plan_id,
           upper(regexp_replace(state_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS state_code,
           CASE WHEN birth_year BETWEEN 10000000 AND 99999999 THEN birth_year // 10000
                ELSE birth_year END AS birth_year,
           upper(regexp_replace(gender_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS gender_code,
           upper(regexp_replace(low_income_subsidy_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS low_income_subsidy_code,
           enrollment_start_date, enrollment_end_date, is_active
    FROM members_latest
),
members_ok AS (
    SELECT * FROM members_clean
    WHERE (enrollment_end_date IS NULL OR enrollment_start_date <= enrollment_end_date)
      AND regexp_full_match(contract_id, 'H[0-9]{4}')
      AND birth_year BETWEEN 1900 AND 2006
),
claims_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id
                                     ORDER BY _load_timestamp DESC NULLS LAST,
                                              paid_amount DESC NULLS LAST,
                                              days_supply DESC NULLS LAST,
                                              member_id DESC NULLS LAST, contract_id DESC NULLS LAST,
                                              plan_id DESC NULLS LAST, ndc DESC NULLS LAST,
                                              drug_class DESC NULLS LAST, fill_date DESC NULLS LAST,
                                              quantity_dispensed DESC NULLS LAST,
                                              pharmacy_npi DESC NULLS LAST,
                                              prescriber_npi DESC NULLS LAST,
                                              measurement_year DESC NULLS LAST) AS rn
        FROM raw_pharmacy_claims) WHERE rn = 1
),
claims_clean AS (
    SELECT claim_id, member_id,
           upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
           plan_id,
           CASE WHEN length(regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 10
                THEN '0' || regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')
                ELSE regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') END AS ndc,
           days_supply, fill_date, quantity_dispensed, pharmacy_npi, prescriber_npi, paid_amount
    FROM claims_latest
),
claims_ok AS (
    SELECT c.*, d.rxnorm_cui,
           regexp_replace(d.drug_name, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS drug_name,
           d.therapeutic_class, d.is_high_risk_elderly,
           year(c.fill_date) AS measurement_year
    FROM claims_clean c LEFT JOIN raw_drug_reference d ON d.ndc = c.ndc
    WHERE c.fill_date IS NOT NULL AND c.fill_date <= DATE '2024-12-31'
      AND c.ndc IS NOT NULL AND length(c.ndc) = 11
      AND c.days_supply BETWEEN 1 AND 365
      AND c.member_id IN (SELECT member_id FROM members_ok)
),
full_year_2024 AS (
    SELECT * FROM members_ok
    WHERE enrollment_start_date <= DATE '2024-01-01'
      AND (enrollment_end_date IS NULL OR enrollment_end_date >= DATE '2024-12-31')
),
definitions_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY measure_code, measurement_year
                                     ORDER BY effective_start_date DESC, measure_version DESC) AS rn
        FROM measure_definitions) WHERE rn = 1
)
