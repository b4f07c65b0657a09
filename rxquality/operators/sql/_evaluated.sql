-- Batch evaluation of each logged response (caveats absent, review flag present).
evaluated AS (
    SELECT a.audit_id, a.agent_name, len(p.phi_issues) = 0 AS phi_pass, g.score AS grounding_score,
           coalesce(a.confidence_level, '') <> '' AS has_confidence,
           len(p.phi_issues) = 0 AND coalesce(a.confidence_level, '') <> '' AS overall_pass,
           list_concat(p.phi_issues, list_filter([
               CASE WHEN g.score < 0.5 THEN 'Low evidence grounding score: '
                    || regexp_replace(CAST(g.score AS VARCHAR), '(\.\d)0$', '\1')
                    || '. Response may not be adequately grounded in retrieved documents.' END,
               CASE WHEN coalesce(a.confidence_level, '') = '' THEN 'Missing confidence_level in response.' END,
               'Missing caveats in response. All healthcare AI responses should include caveats.',
               CASE WHEN a.latency_ms > 30000 THEN 'High latency: ' || CAST(a.latency_ms AS VARCHAR)
                    || 'ms exceeds 30 second threshold.' END], lambda x: x IS NOT NULL)) AS issues
    FROM agent_audit_log a JOIN phi p USING (audit_id)
    JOIN (SELECT audit_id,
                 CAST(CASE WHEN coalesce(len(retrieval_sources), 0) = 0 THEN 0
                      ELSE round_even(len(list_filter(retrieval_sources, lambda x: x IS NOT NULL AND x.excerpt IS NOT NULL
                                                      AND length(x.excerpt) > 10)) * 1.0 / len(retrieval_sources), 2)
                      END AS DECIMAL(3,2)) AS score
          FROM agent_audit_log) g USING (audit_id)
)
