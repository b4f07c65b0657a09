-- Curated claims as user analyst_007 in the ANALYST role may see them.
WITH {{curated}},
granted AS (
    SELECT DISTINCT upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id
    FROM contract_user_access_map
    WHERE lower(regexp_replace(username, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'analyst_007'
)
SELECT claim_id, 'MBR***' || right(member_id, 4) AS member_id, contract_id, ndc, therapeutic_class,
       days_supply, fill_date, CAST(NULL AS DECIMAL(12,2)) AS paid_amount
FROM claims_ok WHERE contract_id IN (SELECT contract_id FROM granted)
