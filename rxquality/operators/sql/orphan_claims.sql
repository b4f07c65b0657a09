-- Claim rows whose member is not a current accepted member.
WITH {{curated}}
SELECT claim_id, member_id, CAST(count(*) AS BIGINT) AS rows,
       member_id IN (SELECT member_id FROM raw_members WHERE member_id IS NOT NULL) AS member_known_raw
FROM raw_pharmacy_claims
WHERE member_id NOT IN (SELECT member_id FROM members_ok)
GROUP BY claim_id, member_id
