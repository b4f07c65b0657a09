-- Member-measure-year fact for 2022-2024, shared by the gold-layer statements.
years AS (SELECT unnest([2022, 2023, 2024]) AS y),
members_y AS (
    SELECT m.*, years.y
    FROM members_clean m, years
    WHERE (m.enrollment_end_date IS NULL OR m.enrollment_start_date <= m.enrollment_end_date)
      AND regexp_full_match(m.contract_id, 'H[0-9]{4}')
      AND m.birth_year BETWEEN 1900 AND years.y - 18
      AND m.enrollment_start_date <= make_date(years.y, 1, 1)
      AND (m.enrollment_end_date IS NULL OR m.enrollment_end_date >= make_date(years.y, 12, 31))
),
claims_y AS (SELECT *, year(fill_date) AS y FROM claims_ok),
interventions_clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT intervention_id, member_id, intervention_date, year(intervention_date) AS y,
               upper(regexp_replace(intervention_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS intervention_type,
               upper(regexp_replace(outcome, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS outcome,
               row_number() OVER (PARTITION BY intervention_id ORDER BY _load_timestamp DESC NULLS LAST) AS rn
        FROM raw_mtm_interventions) WHERE rn = 1 AND intervention_date IS NOT NULL
),
hrm AS (
    SELECT m.member_id, m.y, 'HRM_V1' AS measure_code,
           bool_or(coalesce(c.is_high_risk_elderly, false)) IS TRUE AS in_numerator,
           CAST(NULL AS DECIMAL(5,3)) AS pdc_value
    FROM members_y m LEFT JOIN claims_y c ON c.member_id = m.member_id AND c.y = m.y
    WHERE m.y - m.birth_year >= 65
    GROUP BY m.member_id, m.y
),
pdc_listed AS (
    SELECT member_id, claim_id, fill_date, days_supply, y,
           CASE WHEN therapeutic_class = 'STATIN' THEN 'PDC_STATIN'
                WHEN therapeutic_class IN ('ACE_INHIBITOR', 'ARB') THEN 'PDC_RASA'
                WHEN therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA') THEN 'PDC_DIAB' END AS measure_code
    FROM claims_y
),
pdc_fills AS (
    SELECT member_id, measure_code, y, days_supply,
           datediff('day', make_date(y, 1, 1), fill_date) AS fday,
           datediff('day', make_date(y, 1, 1), make_date(y + 1, 1, 1)) AS ndays,
           row_number() OVER (PARTITION BY member_id, measure_code, y ORDER BY fill_date, claim_id) AS rn
    FROM pdc_listed WHERE measure_code IS NOT NULL
),
pdc_walk(member_id, measure_code, y, rn, ndays, end_day, covered) AS (
    SELECT member_id, measure_code, y, rn, ndays, fday + days_supply,
           least(fday + days_supply, ndays) - fday
    FROM pdc_fills WHERE rn = 1
    UNION ALL
    SELECT f.member_id, f.measure_code, f.y, f.rn, f.ndays, greatest(w.end_day, f.fday) + f.days_supply,
           greatest(0, least(greatest(w.end_day, f.fday) + f.days_supply, f.ndays)
                       - greatest(w.end_day, f.fday))
    FROM pdc_walk w JOIN pdc_fills f
      ON f.member_id = w.member_id AND f.measure_code = w.measure_code AND f.y = w.y AND f.rn = w.rn + 1
),
pdc_cov AS (
    SELECT member_id, measure_code, y, sum(covered) AS covered, max(ndays) AS ndays
    FROM pdc_walk GROUP BY ALL
),
pdc AS (
    SELECT p.member_id, p.y, p.measure_code,
           p.covered >= coalesce(d.pdc_threshold, 0.800) * p.ndays AS in_numerator,
           CAST(((2000 * p.covered + p.ndays) // (2 * p.ndays)) / 1000.0 AS DECIMAL(5,3)) AS pdc_value
    FROM pdc_cov p
    JOIN members_y m ON m.member_id = p.member_id AND m.y = p.y
    LEFT JOIN definitions_current d ON d.measure_code = p.measure_code AND d.measurement_year = p.y
),
supd AS (
    SELECT m.member_id, m.y, 'SUPD_V1' AS measure_code,
           coalesce(bool_or(c.therapeutic_class = 'STATIN'), false) AS in_numerator,
           CAST(NULL AS DECIMAL(5,3)) AS pdc_value
    FROM members_y m JOIN claims_y c ON c.member_id = m.member_id AND c.y = m.y
    GROUP BY m.member_id, m.y
    HAVING count(DISTINCT c.fill_date) FILTER (WHERE c.therapeutic_class IN ('BIGUANIDE', 'SULFONYLUREA', 'INSULIN')) >= 2
),
ddi_a AS (SELECT member_id, y, fill_date AS s, fill_date + days_supply AS e FROM claims_y
          WHERE therapeutic_class = 'ANTICOAGULANT'),
ddi_b AS (SELECT member_id, y, fill_date AS s, fill_date + days_supply AS e FROM claims_y
          WHERE therapeutic_class = 'NSAID'),
ddi AS (
    SELECT m.member_id, m.y, 'DDI_WARFARIN_NSAID' AS measure_code,
           count(b.member_id) > 0 AS in_numerator, CAST(NULL AS DECIMAL(5,3)) AS pdc_value
    FROM members_y m JOIN ddi_a a ON a.member_id = m.member_id AND a.y = m.y
    LEFT JOIN ddi_b b ON b.member_id = a.member_id AND b.y = a.y AND a.s < b.e AND b.s < a.e
    GROUP BY m.member_id, m.y
),
cmr AS (
    SELECT m.member_id, m.y, 'CMR_V1' AS measure_code,
           coalesce(bool_or(i.intervention_type = 'CMR' AND i.outcome = 'COMPLETED'), false) AS in_numerator,
           CAST(NULL AS DECIMAL(5,3)) AS pdc_value
    FROM members_y m JOIN interventions_clean i ON i.member_id = m.member_id AND i.y = m.y
    GROUP BY m.member_id, m.y
),
results AS (
    SELECT member_id, y, measure_code, in_numerator, pdc_value FROM hrm
    UNION ALL SELECT member_id, y, measure_code, in_numerator, pdc_value FROM pdc
    UNION ALL SELECT member_id, y, measure_code, in_numerator, pdc_value FROM supd
    UNION ALL SELECT member_id, y, measure_code, in_numerator, pdc_value FROM ddi
    UNION ALL SELECT member_id, y, measure_code, in_numerator, pdc_value FROM cmr
),
codes AS (SELECT unnest(['HRM_V1', 'PDC_STATIN', 'PDC_RASA', 'PDC_DIAB', 'SUPD_V1',
                         'DDI_WARFARIN_NSAID', 'CMR_V1']) AS code),
excl AS (
    SELECT e.member_id, coalesce(e.measure_code, codes.code) AS measure_code, e.measurement_year AS y,
           min(coalesce(upper(regexp_replace(e.reason, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')),
                        'UNSPECIFIED')) AS reason
    FROM member_exclusions e JOIN codes ON e.measure_code IS NULL OR e.measure_code = codes.code
    GROUP BY ALL
),
gaps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT member_id, measure_code, measurement_year AS y, gap_status, risk_score,
               gap_detected_date, evidence_summary,
               row_number() OVER (PARTITION BY member_id, measure_code, measurement_year
                                  ORDER BY gap_detected_date DESC NULLS LAST,
                                           _load_timestamp DESC NULLS LAST, gap_id DESC) AS rn
        FROM raw_patient_safety_gaps
        WHERE measure_code IS NOT NULL AND measurement_year IS NOT NULL) WHERE rn = 1
),
fact_base AS (
    SELECT r.*, m.contract_id, m.plan_id, d.measure_version,
           CASE WHEN coalesce(d.star_rating_direction,
                              CASE WHEN r.measure_code IN ('HRM_V1', 'DDI_WARFARIN_NSAID')
                                   THEN 'LOWER_IS_BETTER' ELSE 'HIGHER_IS_BETTER' END) = 'LOWER_IS_BETTER'
                THEN NOT r.in_numerator ELSE r.in_numerator END AS compliance_flag,
           x.reason AS exclusion_reason,
           g.gap_status AS raw_status, g.risk_score AS gap_risk, g.gap_detected_date,
           g.evidence_summary, g.member_id IS NOT NULL AS gap_exists
    FROM results r
    JOIN members_y m ON m.member_id = r.member_id AND m.y = r.y
    LEFT JOIN definitions_current d ON d.measure_code = r.measure_code AND d.measurement_year = r.y
    LEFT JOIN excl x ON x.member_id = r.member_id AND x.measure_code = r.measure_code AND x.y = r.y
    LEFT JOIN gaps g ON g.member_id = r.member_id AND g.measure_code = r.measure_code AND g.y = r.y
),
fact AS (
    SELECT md5(member_id || '|' || measure_code || '|' || CAST(y AS VARCHAR)) AS fact_id,
           member_id, contract_id, plan_id, measure_code, measure_version,
           CAST(y AS INTEGER) AS measurement_year, true AS in_denominator, in_numerator,
           exclusion_reason IS NOT NULL AS excluded, exclusion_reason, pdc_value, compliance_flag,
           CAST(CASE WHEN compliance_flag THEN 0
                     ELSE coalesce(gap_risk,
                                   CASE WHEN measure_code LIKE 'PDC%' THEN 1 - pdc_value
                                        WHEN measure_code = 'DDI_WARFARIN_NSAID' THEN 0.9
                                        WHEN measure_code = 'HRM_V1' THEN 0.7
                                        WHEN measure_code = 'SUPD_V1' THEN 0.6
                                        WHEN measure_code = 'CMR_V1' THEN 0.3 END) END
                AS DECIMAL(5,3)) AS risk_score,
           CASE WHEN NOT compliance_flag THEN
                     CASE WHEN upper(regexp_replace(raw_status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))
                               IN ('IN_PROGRESS', 'ESCALATED')
                          THEN upper(regexp_replace(raw_status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))
                          ELSE 'OPEN' END
                WHEN gap_exists THEN 'CLOSED' END AS gap_status,
           gap_detected_date, evidence_summary
    FROM fact_base
)
