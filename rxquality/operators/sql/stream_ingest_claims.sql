-- Of the claim rows that pass the checks, one per claim and load time -- higher amount, then supply -- enriched.
WITH {{curated}},
cleaned AS (
    SELECT claim_id, _load_timestamp, member_id,
           upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
           CASE WHEN length(regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 10
                THEN '0' || regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')
                ELSE regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') END AS ndc,
           days_supply, fill_date, paid_amount
    FROM raw_pharmacy_claims
)
SELECT * EXCLUDE (rn) FROM (
SELECT c.claim_id, c._load_timestamp, c.member_id, c.contract_id, c.ndc, c.days_supply, c.fill_date,
       c.paid_amount, d.therapeutic_class,
       regexp_replace(d.drug_name, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS drug_name,
       d.is_high_risk_elderly,
       row_number() OVER (PARTITION BY c.claim_id, c._load_timestamp
                          ORDER BY c.paid_amount DESC NULLS LAST, c.days_supply DESC NULLS LAST, c.member_id DESC NULLS LAST,
                                   c.contract_id DESC NULLS LAST, c.ndc DESC NULLS LAST, c.fill_date DESC NULLS LAST) AS rn
FROM cleaned c LEFT JOIN raw_drug_reference d ON d.ndc = c.ndc
WHERE c.fill_date IS NOT NULL AND c.fill_date <= DATE '2024-12-31' AND c.ndc IS NOT NULL
  AND length(c.ndc) = 11 AND c.days_supply BETWEEN 1 AND 365
  AND c.member_id IN (SELECT member_id FROM members_ok)) WHERE rn = 1
