-- Chunks of at most 8,192 characters, in order, with document attributes.
SELECT doc_id, CAST(k AS INTEGER) AS chunk_sequence, substring(text, k * 8192 + 1, 8192) AS chunk_text, lang, source
FROM (SELECT *, unnest(range(0, CAST(CASE WHEN length(text) <= 8192 THEN 1
                                          ELSE 1 + ceil((length(text) - 8192) / 8192.0) END AS BIGINT))) AS k
      FROM documents WHERE text IS NOT NULL AND length(text) > 0)
