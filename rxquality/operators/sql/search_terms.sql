-- Per corpus and chunk: each term's count and the chunk's total terms.
WITH chunks AS (
    SELECT DISTINCT ON (chunk_id) chunk_id,
           upper(regexp_replace(doc_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS corpus,
           list_filter(regexp_split_to_array(lower(chunk_text), '[^\pL\p{Nd}]+'), lambda x: x <> '') AS terms
    FROM raw_document_chunks
),
kept AS (SELECT * FROM chunks
         WHERE corpus IN ('MEASURE_SPEC', 'POLICY', 'CLINICAL_GUIDANCE', 'SAFETY_BULLETIN') AND len(terms) > 0)
SELECT corpus, chunk_id, term, CAST(count(*) AS INTEGER) AS term_count, CAST(any_value(len(terms)) AS INTEGER) AS chunk_length
FROM (SELECT corpus, chunk_id, terms, unnest(terms) AS term FROM kept)
GROUP BY corpus, chunk_id, term
