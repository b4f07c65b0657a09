-- Same-class non-high-risk alternatives for each high-risk drug dispensed in 2024.
WITH {{curated}},
dispensed AS (
    SELECT therapeutic_class, drug_name, count(DISTINCT member_id) AS members
    FROM claims_ok WHERE year(fill_date) = 2024 AND is_high_risk_elderly AND therapeutic_class IS NOT NULL
    GROUP BY ALL
),
safe AS (
    SELECT therapeutic_class,
           list_sort(list(DISTINCT regexp_replace(drug_name, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'))
                     FILTER (WHERE drug_name IS NOT NULL)) AS alternatives
    FROM raw_drug_reference WHERE is_high_risk_elderly = false GROUP BY therapeutic_class
)
SELECT d.therapeutic_class, d.drug_name, CAST(d.members AS BIGINT) AS members,
       coalesce(s.alternatives, []) AS alternatives,
       CAST(len(coalesce(s.alternatives, [])) AS INTEGER) AS alternative_count
FROM dispensed d LEFT JOIN safe s USING (therapeutic_class)
