-- Every pair of accepted anticoagulant and NSAID submissions of one member whose supplies share a day.
WITH {{curated}},
cleaned AS (
    SELECT claim_id, _load_timestamp, member_id,
           upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
           CASE WHEN length(regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 10
                THEN '0' || regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')
                ELSE regexp_replace(ndc, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') END AS ndc,
           days_supply, fill_date, paid_amount
    FROM raw_pharmacy_claims
),
supplies AS (
    SELECT c.member_id, c.claim_id, c.fill_date, c.fill_date + c.days_supply AS ends, d.therapeutic_class
    FROM cleaned c JOIN raw_drug_reference d ON d.ndc = c.ndc
    WHERE c.fill_date <= DATE '2024-12-31' AND length(c.ndc) = 11 AND c.days_supply BETWEEN 1 AND 365
      AND c.member_id IN (SELECT member_id FROM members_ok)
)
SELECT a.member_id, a.claim_id AS anticoagulant_claim_id, b.claim_id AS nsaid_claim_id, min(greatest(a.fill_date, b.fill_date)) AS first_shared_day
FROM supplies a JOIN supplies b ON b.member_id = a.member_id AND b.claim_id <> a.claim_id AND a.fill_date < b.ends AND b.fill_date < a.ends
WHERE a.therapeutic_class = 'ANTICOAGULANT' AND b.therapeutic_class = 'NSAID'
GROUP BY ALL
