-- Fills behind a flag, gaps, interventions and decisions of members with a failing result in 2024, in order.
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
flagged AS (SELECT DISTINCT member_id FROM fact WHERE measurement_year = 2024 AND NOT compliance_flag),
named AS (SELECT DISTINCT e.claim_id FROM ev e JOIN fact f ON f.member_id = e.member_id AND f.measure_code = e.measure_code
          AND f.measurement_year = e.y WHERE e.y = 2024 AND NOT f.compliance_flag),
events AS (
    SELECT member_id, 'FILL' AS event_type, claim_id AS event_id, fill_date AS event_date, upper(regexp_replace(drug_name, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS subject, NULL AS status
    FROM claims_ok WHERE claim_id IN (SELECT claim_id FROM named)
    UNION ALL
    SELECT member_id, 'GAP', gap_id, gap_detected_date, upper(regexp_replace(measure_code, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')), upper(regexp_replace(gap_status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))
    FROM raw_patient_safety_gaps WHERE measurement_year = 2024
    UNION ALL
    SELECT member_id, 'INTERVENTION', intervention_id, intervention_date, intervention_type, outcome FROM interventions_clean WHERE y = 2024
    UNION ALL
    SELECT member_id, 'DECISION', CAST(decision_id AS VARCHAR), CAST(decided_at AS DATE), upper(regexp_replace(recommendation_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')), upper(regexp_replace(status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))
    FROM review_decisions WHERE measurement_year = 2024
)
SELECT sha256('audit-extract-key|' || member_id) AS member_token,
       row_number() OVER (PARTITION BY member_id ORDER BY event_date NULLS LAST, event_type, event_id) AS position,
       event_type, event_id, event_date, subject, status
FROM events WHERE member_id IN (SELECT member_id FROM flagged)
