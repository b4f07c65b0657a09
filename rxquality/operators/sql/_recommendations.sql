-- Rule-based recommendations over the fact fragment.
failing AS (SELECT * FROM fact WHERE NOT compliance_flag),
rec_member AS (
    SELECT member_id, measurement_year, any_value(contract_id) AS contract_id,
           min(measure_code) FILTER (WHERE measure_code = 'DDI_WARFARIN_NSAID') AS ddi,
           min(measure_code) FILTER (WHERE measure_code = 'CMR_V1') AS cmr,
           min(measure_code) FILTER (WHERE measure_code = 'HRM_V1') AS hrm,
           min(measure_code) FILTER (WHERE measure_code = 'SUPD_V1') AS supd,
           min(measure_code) FILTER (WHERE measure_code IN ('PDC_STATIN', 'PDC_RASA', 'PDC_DIAB')) AS pdc
    FROM failing GROUP BY member_id, measurement_year
),
rec_noresp AS (
    SELECT member_id, y AS measurement_year FROM interventions_clean
    WHERE outcome = 'NO_RESPONSE' GROUP BY ALL HAVING count(*) >= 3
),
rec_poly AS (
    SELECT member_id, year(fill_date) AS measurement_year FROM claims_ok
    WHERE fill_date + days_supply > make_date(year(fill_date), 12, 31)
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(upper(drug_name), 'NDC:' || ndc)) > 10
),
rec_candidates AS (
    SELECT m.*, n.member_id IS NOT NULL AS mtm, p.member_id IS NOT NULL AS poly
    FROM rec_member m
    LEFT JOIN rec_noresp n ON n.member_id = m.member_id AND n.measurement_year = m.measurement_year
    LEFT JOIN rec_poly p ON p.member_id = m.member_id AND p.measurement_year = m.measurement_year
),
rec_rows AS (
    SELECT member_id, contract_id, measurement_year, mtm, t.o, t.kind, t.code
    FROM rec_candidates,
    LATERAL (VALUES (1, 'ESCALATE_CLINICAL', ddi, ddi IS NOT NULL),
                    (2, 'MTM_REVIEW', NULL, mtm),
                    (3, 'CMR', cmr, cmr IS NOT NULL OR poly),
                    (4, 'PHARMACIST_CONSULT', hrm, hrm IS NOT NULL),
                    (5, 'PROVIDER_OUTREACH', supd, supd IS NOT NULL),
                    (6, 'MEMBER_OUTREACH', pdc, pdc IS NOT NULL)) t(o, kind, code, fire)
    WHERE t.fire
),
recommendations AS (
    SELECT md5(member_id || '|' || CAST(measurement_year AS VARCHAR) || '|' || kind) AS recommendation_id,
           member_id, contract_id, measurement_year, kind AS recommendation_type,
           CAST(row_number() OVER (PARTITION BY member_id, measurement_year ORDER BY o) AS INTEGER) AS recommendation_rank,
           code AS measure_code, mtm AS care_management_flag, 'PENDING' AS analyst_review_status
    FROM rec_rows
)
