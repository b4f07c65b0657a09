-- Cited documents of each logged response, resolved against the chunk table.
WITH cited AS (
    SELECT audit_id, item.source AS source, CAST(count(*) AS INTEGER) AS citations
    FROM (SELECT audit_id, unnest(retrieval_sources) AS item FROM agent_audit_log)
    WHERE item.source IS NOT NULL GROUP BY ALL
),
docs AS (
    SELECT * FROM (SELECT doc_id, doc_title, doc_type,
                          row_number() OVER (PARTITION BY doc_id ORDER BY chunk_sequence NULLS LAST, chunk_id) AS rn
                   FROM raw_document_chunks) WHERE rn = 1
)
SELECT c.audit_id, c.source, c.citations, d.doc_id IS NOT NULL AS found, d.doc_title, d.doc_type
FROM cited c LEFT JOIN docs d ON d.doc_id = c.source
