-- Identifier-pattern issues of each logged response summary.
phi AS (
    SELECT audit_id, list_filter([
        CASE WHEN regexp_matches(coalesce(response_summary, ''), '\b\d{3}-\d{2}-\d{4}\b')
             THEN 'Potential PHI pattern detected: \b\d{3}-\d{2}-\d{4}\b' END,
        CASE WHEN regexp_matches(coalesce(response_summary, ''), '\b1[A-Z0-9]{10}[A-Z]\b')
             THEN 'Potential PHI pattern detected: \b1[A-Z0-9]{10}[A-Z]\b' END,
        CASE WHEN regexp_matches(coalesce(response_summary, ''), '\b\d{1,2}/\d{1,2}/\d{4}\b')
             THEN 'Potential PHI pattern detected: \b\d{1,2}/\d{1,2}/\d{4}\b' END,
        CASE WHEN NOT regexp_matches(coalesce(response_summary, ''), '\bMBR\d{8}\b')
                  AND regexp_matches(coalesce(response_summary, ''), '(?i)member[_\s]id[:\s]+\S+')
                  AND NOT contains(coalesce(response_summary, ''), 'MBR***')
             THEN 'Potential unmasked member ID in response' END], lambda x: x IS NOT NULL) AS phi_issues
    FROM agent_audit_log
)
