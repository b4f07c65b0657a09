-- Gap-agent decisions logged in October 2024.
SELECT audit_id, session_id, agent_name, user_role, query_timestamp, query_summary, response_summary,
       confidence_level, human_review_required, latency_ms
FROM agent_audit_log
WHERE agent_name = 'PATIENT_SAFETY_GAP_DETECTION_AGENT'
  AND query_timestamp >= TIMESTAMP '2024-10-01 00:00:00' AND query_timestamp < TIMESTAMP '2024-11-01 00:00:00'
