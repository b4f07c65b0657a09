-- The nine known feed problems of the member and claim sources.
WITH m AS (
    SELECT count(*) - count(DISTINCT member_id) AS duplicate_member_rows,
           count(*) FILTER (WHERE is_active = false AND enrollment_end_date IS NULL) AS terminated_without_end,
           count(*) FILTER (WHERE birth_year > 9999) AS birth_year_full_date,
           count(*) FILTER (WHERE state_code IS NULL OR regexp_replace(state_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') = '') AS state_code_missing
    FROM raw_members
),
c AS (
    SELECT count(*) - count(DISTINCT claim_id) AS duplicate_claim_rows,
           count(*) FILTER (WHERE days_supply = 0) AS zero_days_supply,
           count(*) FILTER (WHERE length(regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 10) AS ndc_ten_digits,
           count(*) FILTER (WHERE fill_date > DATE '2024-12-31') AS fill_date_future,
           count(*) FILTER (WHERE prescriber_npi IS NULL OR regexp_replace(prescriber_npi, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') = '') AS prescriber_missing
    FROM raw_pharmacy_claims
)
SELECT table_name, issue, CAST(n AS BIGINT) AS affected_rows
FROM m, c, LATERAL (VALUES
    ('raw_members', 'duplicate_member_rows', m.duplicate_member_rows),
    ('raw_members', 'terminated_without_end', m.terminated_without_end),
    ('raw_members', 'birth_year_full_date', m.birth_year_full_date),
    ('raw_members', 'state_code_missing', m.state_code_missing),
    ('raw_pharmacy_claims', 'duplicate_claim_rows', c.duplicate_claim_rows),
    ('raw_pharmacy_claims', 'zero_days_supply', c.zero_days_supply),
    ('raw_pharmacy_claims', 'ndc_ten_digits', c.ndc_ten_digits),
    ('raw_pharmacy_claims', 'fill_date_future', c.fill_date_future),
    ('raw_pharmacy_claims', 'prescriber_missing', c.prescriber_missing)) v(table_name, issue, n)
