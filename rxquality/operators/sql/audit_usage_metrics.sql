-- Daily usage per agent with day-over-day change; cells under 11 events hidden.
WITH daily AS (
    SELECT agent_name, CAST(query_timestamp AS DATE) AS activity_date, count(*) AS events,
           quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
           sum(token_count) AS total_tokens,
           count(*) FILTER (WHERE human_review_required) * 1.0 / nullif(count(human_review_required), 0) AS review_rate,
           count(*) FILTER (WHERE upper(trim(confidence_level, ' \t\n\r' || chr(11) || chr(12))) = 'HIGH') AS hi,
           count(*) FILTER (WHERE upper(trim(confidence_level, ' \t\n\r' || chr(11) || chr(12))) = 'MEDIUM') AS med,
           count(*) FILTER (WHERE upper(trim(confidence_level, ' \t\n\r' || chr(11) || chr(12))) = 'LOW') AS lo
    FROM agent_audit_log WHERE query_timestamp IS NOT NULL GROUP BY ALL
),
w AS (SELECT *, events < 11 AS suppressed,
             lag(events) OVER (PARTITION BY agent_name ORDER BY activity_date) AS prev_events,
             lag(events < 11) OVER (PARTITION BY agent_name ORDER BY activity_date) AS prev_supp
      FROM daily)
SELECT agent_name, activity_date,
       CAST(CASE WHEN NOT suppressed THEN events END AS BIGINT) AS events,
       CASE WHEN NOT suppressed THEN p50 END AS latency_p50,
       CASE WHEN NOT suppressed THEN p95 END AS latency_p95,
       CAST(CASE WHEN NOT suppressed THEN total_tokens END AS BIGINT) AS total_tokens,
       CASE WHEN NOT suppressed THEN review_rate END AS review_rate,
       CAST(CASE WHEN NOT suppressed THEN hi END AS BIGINT) AS high_confidence,
       CAST(CASE WHEN NOT suppressed THEN med END AS BIGINT) AS medium_confidence,
       CAST(CASE WHEN NOT suppressed THEN lo END AS BIGINT) AS low_confidence,
       CAST(CASE WHEN NOT suppressed AND NOT prev_supp THEN events - prev_events END AS BIGINT) AS events_change,
       suppressed
FROM w
