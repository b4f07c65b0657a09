-- Claims behind every failing result; brute-force pairs for the interaction measure.
WITH RECURSIVE {{curated}}, {{fact}},
pdc_listed_ids AS (SELECT member_id, measure_code, y, claim_id FROM
    (SELECT member_id, claim_id, y,
            CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                 WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                 WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
     FROM claims_y) WHERE measure_code IS NOT NULL),
ev AS (
    SELECT member_id, 'HRM_V1' AS measure_code, y, claim_id FROM claims_y WHERE is_high_risk_elderly
    UNION ALL
    SELECT member_id, measure_code, y, claim_id FROM pdc_listed_ids
    UNION ALL
    SELECT member_id, 'SUPD_V1', y, claim_id FROM claims_y
    WHERE therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA', 'INSULIN')
    UNION ALL
    SELECT DISTINCT a.member_id, 'DDI_WARFARIN_NSAID', a.y, x.claim_id
    FROM claims_y a JOIN claims_y b
      ON a.member_id = b.member_id AND a.y = b.y AND a.therapeutic_class = 'ANTICOAGULANT'
     AND b.therapeutic_class = 'NSAID' AND a.fill_date < b.fill_date + b.days_supply
     AND b.fill_date < a.fill_date + a.days_supply,
    LATERAL (VALUES (a.claim_id), (b.claim_id)) x(claim_id)
),
ids AS (SELECT member_id, measure_code, y, list_sort(list(DISTINCT claim_id)) AS l FROM ev GROUP BY ALL)
SELECT f.member_id, f.measure_code, f.measurement_year, f.measure_version,
       coalesce(i.l, []) AS evidence_claim_ids, CAST(len(coalesce(i.l, [])) AS INTEGER) AS evidence_count,
       len(coalesce(i.l, [])) = 0 AS missing_evidence
FROM fact f LEFT JOIN ids i ON i.member_id = f.member_id AND i.measure_code = f.measure_code AND i.y = f.measurement_year
WHERE NOT f.compliance_flag
