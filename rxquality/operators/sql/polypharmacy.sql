-- Members with more than 10 distinct active drugs on 2024-12-31.
WITH {{curated}}
SELECT c.member_id, m.contract_id,
       CAST(count(DISTINCT coalesce(upper(c.drug_name), 'NDC:' || c.ndc)) AS BIGINT) AS active_drug_count
FROM claims_ok c JOIN members_ok m USING (member_id)
WHERE c.fill_date <= DATE '2024-12-31' AND c.fill_date + c.days_supply > DATE '2024-12-31'
GROUP BY c.member_id, m.contract_id
HAVING count(DISTINCT coalesce(upper(c.drug_name), 'NDC:' || c.ndc)) > 10
