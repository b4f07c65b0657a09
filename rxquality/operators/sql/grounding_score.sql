-- Share of each logged response's evidence with an excerpt over 10 characters.
SELECT audit_id, CAST(n AS INTEGER) AS evidence_items, CAST(g AS INTEGER) AS grounded_items,
       CAST(CASE WHEN n = 0 THEN 0 ELSE round_even(g * 1.0 / n, 2) END AS DECIMAL(3,2)) AS grounding_score
FROM (
    SELECT audit_id, coalesce(len(retrieval_sources), 0) AS n,
           coalesce(len(list_filter(retrieval_sources, lambda x: x IS NOT NULL AND x.excerpt IS NOT NULL
                                                            AND length(x.excerpt) > 10)), 0) AS g
    FROM agent_audit_log)
