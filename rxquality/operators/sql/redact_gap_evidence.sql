-- Gap evidence with identifier patterns replaced one pattern after another, and the count replaced.
WITH s0 AS (SELECT gap_id, evidence_summary AS t0 FROM raw_patient_safety_gaps),
s1 AS (SELECT *, len(regexp_extract_all(t0, '\b\d{3}-\d{2}-\d{4}\b')) AS c1,
              regexp_replace(t0, '\b\d{3}-\d{2}-\d{4}\b', '[REDACTED]', 'g') AS t1 FROM s0),
s2 AS (SELECT *, len(regexp_extract_all(t1, '\b1[A-Z0-9]{10}[A-Z]\b')) AS c2,
              regexp_replace(t1, '\b1[A-Z0-9]{10}[A-Z]\b', '[REDACTED]', 'g') AS t2 FROM s1),
s3 AS (SELECT *, len(regexp_extract_all(t2, '\b\d{1,2}/\d{1,2}/\d{4}\b')) AS c3,
              regexp_replace(t2, '\b\d{1,2}/\d{1,2}/\d{4}\b', '[REDACTED]', 'g') AS t3 FROM s2),
s4 AS (SELECT *, len(regexp_extract_all(t3, '\b\d{3}[-. ]\d{3}[-. ]\d{4}\b')) AS c4,
              regexp_replace(t3, '\b\d{3}[-. ]\d{3}[-. ]\d{4}\b', '[REDACTED]', 'g') AS t4 FROM s3),
s5 AS (SELECT *, len(regexp_extract_all(t4, '\bMBR\d{8}\b')) AS c5,
              regexp_replace(t4, '\bMBR\d{8}\b', '[REDACTED]', 'g') AS t5 FROM s4),
s6 AS (SELECT *, len(regexp_extract_all(t5, '(?i)member[_\s]id[:\s]+\S+')) AS c6,
              regexp_replace(t5, '(?i)member[_\s]id[:\s]+\S+', '[REDACTED]', 'g') AS t6 FROM s5)
SELECT gap_id, t6 AS evidence_redacted,
       CAST(coalesce(c1, 0) + coalesce(c2, 0) + coalesce(c3, 0) + coalesce(c4, 0) + coalesce(c5, 0)
            + coalesce(c6, 0) AS INTEGER) AS redactions
FROM s6
