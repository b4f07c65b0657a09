-- Hourly events, slow responses and identifier-pattern failures per agent over the whole log.
WITH {{phi}}
SELECT CAST(date_trunc('hour', a.query_timestamp) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', a.query_timestamp) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       a.agent_name, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE a.latency_ms > 30000) AS BIGINT) AS slow_responses,
       CAST(count(*) FILTER (WHERE len(p.phi_issues) > 0) AS BIGINT) AS phi_failures
FROM agent_audit_log a JOIN phi p USING (audit_id)
WHERE a.query_timestamp IS NOT NULL
GROUP BY ALL
