-- Top five chunks per distinct question by BM25 (k1 1.2, b 0.75).
WITH chunks AS (
    SELECT DISTINCT ON (chunk_id) chunk_id, doc_id,
           upper(regexp_replace(doc_type, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS corpus,
           list_filter(regexp_split_to_array(lower(chunk_text), '[^\pL\p{Nd}]+'), lambda x: x <> '') AS terms
    FROM raw_document_chunks
),
kept AS (SELECT * FROM chunks
         WHERE corpus IN ('MEASURE_SPEC', 'POLICY', 'CLINICAL_GUIDANCE', 'SAFETY_BULLETIN') AND len(terms) > 0),
postings AS (
    SELECT chunk_id, term, count(*) AS f, any_value(len(terms)) AS d
    FROM (SELECT chunk_id, terms, unnest(terms) AS term FROM kept) GROUP BY chunk_id, term
),
stats AS (SELECT count(*) AS n_chunks, avg(len(terms)) AS avg_len FROM kept),
df AS (SELECT term, count(*) AS n FROM postings GROUP BY term),
queries AS (
    SELECT DISTINCT q, unnest(list_distinct(list_filter(regexp_split_to_array(lower(q), '[^\pL\p{Nd}]+'),
                                                   lambda x: x <> ''))) AS term
    FROM (SELECT DISTINCT regexp_replace(message_text, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS q
          FROM agent_calls WHERE message_text IS NOT NULL)
),
scored AS (
    SELECT q.q AS query_text, p.chunk_id,
           sum(ln(1 + (s.n_chunks - df.n + 0.5) / (df.n + 0.5)) * p.f * 2.2
               / (p.f + 1.2 * (0.25 + 0.75 * p.d / s.avg_len))) AS score
    FROM queries q JOIN postings p USING (term) JOIN df USING (term), stats s
    GROUP BY q.q, p.chunk_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY score DESC, chunk_id) AS rank
           FROM scored WHERE score > 0)
SELECT r.query_text, CAST(r.rank AS INTEGER) AS rank, r.chunk_id, k.doc_id, r.score
FROM ranked r JOIN kept k USING (chunk_id) WHERE r.rank <= 5
