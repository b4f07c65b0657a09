-- Chunks whose text carries identifier patterns (NULL text passes).
WITH c AS (SELECT DISTINCT ON (chunk_id) chunk_id, doc_id, doc_type, coalesce(chunk_text, '') AS t
           FROM raw_document_chunks),
s AS (
    SELECT chunk_id, doc_id,
           upper(regexp_replace(doc_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS doc_type,
           list_filter([
               CASE WHEN regexp_matches(t, '\b\d{3}-\d{2}-\d{4}\b') THEN 'Potential PHI pattern detected: \b\d{3}-\d{2}-\d{4}\b' END,
               CASE WHEN regexp_matches(t, '\b1[A-Z0-9]{10}[A-Z]\b') THEN 'Potential PHI pattern detected: \b1[A-Z0-9]{10}[A-Z]\b' END,
               CASE WHEN regexp_matches(t, '\b\d{1,2}/\d{1,2}/\d{4}\b') THEN 'Potential PHI pattern detected: \b\d{1,2}/\d{1,2}/\d{4}\b' END,
               CASE WHEN NOT regexp_matches(t, '\bMBR\d{8}\b') AND regexp_matches(t, '(?i)member[_\s]id[:\s]+\S+')
                         AND NOT contains(t, 'MBR***') THEN 'Potential unmasked member ID in response' END],
               lambda x: x IS NOT NULL) AS phi_issues
    FROM c
)
SELECT * FROM s WHERE len(phi_issues) > 0
