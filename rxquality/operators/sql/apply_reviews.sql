-- Each recommendation with its latest analyst decision.
WITH RECURSIVE {{curated}}, {{fact}}, {{recommendations}},
decisions AS (
    SELECT *, row_number() OVER (PARTITION BY member_id, measurement_year, recommendation_type
                                 ORDER BY decided_at DESC, decision_id DESC) AS rn,
           count(*) OVER (PARTITION BY member_id, measurement_year, recommendation_type) AS n
    FROM review_decisions WHERE status IS NOT NULL
)
SELECT r.recommendation_id, r.member_id, r.measurement_year, r.recommendation_type,
       coalesce(upper(regexp_replace(d.status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')), 'PENDING') AS analyst_review_status,
       d.notes AS analyst_notes,
       CASE WHEN upper(regexp_replace(d.status, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = 'ACTIONED'
            THEN CAST(d.decided_at AS DATE) END AS actioned_date,
       CAST(coalesce(d.n, 0) AS BIGINT) AS decision_count
FROM recommendations r
LEFT JOIN decisions d ON d.rn = 1 AND d.member_id = r.member_id
      AND d.measurement_year = r.measurement_year AND d.recommendation_type = r.recommendation_type
