-- The best policy passage of each recommendation's contract, else the best clinical guidance.
WITH RECURSIVE {{curated}}, {{fact}}, {{recommendations}},
chunks AS (
    SELECT DISTINCT ON (chunk_id) chunk_id, doc_id, effective_year, upper(regexp_replace(contract_id, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS contract_id,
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
words AS (SELECT DISTINCT recommendation_type, unnest(string_split(lower(recommendation_type), '_')) AS term FROM recommendations),
scored AS (
    SELECT w.recommendation_type, p.chunk_id,
           sum(ln(1 + (s.n_chunks - df.n + 0.5) / (df.n + 0.5)) * p.f * 2.2 / (p.f + 1.2 * (0.25 + 0.75 * p.d / s.avg_len)) ORDER BY w.term) AS score
    FROM words w JOIN postings p USING (term) JOIN df USING (term), stats s GROUP BY ALL
),
found AS (
    SELECT r.recommendation_id, CASE WHEN k.corpus = 'POLICY' THEN 'POLICY' ELSE 'GUIDANCE' END AS support, k.chunk_id, k.doc_id, s.score,
           row_number() OVER (PARTITION BY r.recommendation_id ORDER BY k.corpus = 'POLICY' DESC, round(s.score, 12) DESC, k.chunk_id) AS rn
    FROM recommendations r JOIN scored s USING (recommendation_type) JOIN kept k USING (chunk_id)
    WHERE s.score > 0 AND (k.effective_year IS NULL OR k.effective_year <= r.measurement_year)
      AND (k.corpus = 'CLINICAL_GUIDANCE' OR (k.corpus = 'POLICY' AND k.contract_id = r.contract_id))
)
SELECT r.recommendation_id, r.member_id, r.contract_id, r.measurement_year, r.recommendation_type,
       coalesce(f.support, 'NONE') AS support, f.chunk_id, f.doc_id, f.score
FROM recommendations r LEFT JOIN found f ON f.recommendation_id = r.recommendation_id AND f.rn = 1
