-- How often each agent produced each evaluation issue.
WITH {{phi}}, {{evaluated}}
SELECT agent_name, issue, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT agent_name, unnest(issues) AS issue FROM evaluated) GROUP BY ALL
