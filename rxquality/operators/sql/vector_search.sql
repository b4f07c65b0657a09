-- Five nearest neighbours of every non-zero embedding by cosine (pairwise, for checking).
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS dim,
           sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
    FROM embeddings WHERE embedding IS NOT NULL
),
nz AS (SELECT * FROM v WHERE norm > 0),
pairs AS (
    SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id,
           list_sum(list_transform(list_zip(a.e, b.e), lambda p: p[1] * p[2])) / (a.norm * b.norm) AS cosine
    FROM nz a JOIN nz b ON a.dim = b.dim AND a.vec_id <> b.vec_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, neighbor_id) AS rank FROM pairs)
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM ranked WHERE rank <= 5
