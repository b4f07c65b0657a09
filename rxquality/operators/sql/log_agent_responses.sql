-- One audit-log row per call, summaries cut to 500 and 1,000 characters.
WITH {{decoded}}
SELECT audit_id, session_id,
       coalesce(agent_name,
                CASE WHEN coalesce(trim(forced_agent, ' \t\n\r' || chr(11) || chr(12)), '') <> '' THEN forced_agent END,
                CASE WHEN regexp_matches(lower(coalesce(message_text, '')), '(why was|explain why|audit|compliance|explainability|transparency)|how was .*(flagged|scored|recommended|calculated)|evidence (for|behind|supporting) .*(decision|flag|recommendation)')
                          THEN 'AUDIT_EXPLAINABILITY_AGENT'
                     WHEN regexp_matches(lower(coalesce(message_text, '')), '(performance|trend|measure rate|star rating)|how (is|are|did|does) .*(contract|plan|region|provider) (perform|doing|trend)|(compare|benchmark|target|improvement opportunity)|(year.over.year|yoy|prior year|historical)')
                          THEN 'STARS_PERFORMANCE_ANALYTICS_AGENT'
                     WHEN regexp_matches(lower(coalesce(message_text, '')), 'what (is|does|are) .*(measure|numerator|denominator|exclusion|threshold)|explain .*(measure|hrm|ddi|supd|pdc|mtm|cmr)|how (is|does) .*(measure|star|rating) (calculated|work|defined)|(denominator|numerator|exclusion) logic|measure (definition|spec|change|version)')
                          THEN 'MEASURE_INTERPRETATION_AGENT'
                     WHEN regexp_matches(lower(coalesce(message_text, '')), '(gap|at.risk|medication safety)|(which|what|show) members? .*(risk|gap|open|flagged)|(hrm|ddi|pdc|supd|mtm) (gap|risk|fail|not meeting)|members? (with|at|who) .*(risk|gap|flag)|(detect|identify|find) .*(gap|risk|safety issue)')
                          THEN 'PATIENT_SAFETY_GAP_DETECTION_AGENT'
                     WHEN regexp_matches(lower(coalesce(message_text, '')), '(recommend|intervention|outreach|action|what should)|(cmr|tmr|pharmacist)|(formulary|alternative|switch|change) .*(medication|drug|therapy)|(next step|action plan|care plan|engagement)')
                          THEN 'OUTREACH_RECOMMENDATION_AGENT'
                     ELSE 'MEASURE_INTERPRETATION_AGENT' END) AS agent_name,
       user_role, request_ts AS query_timestamp,
       substring(coalesce(message_text, ''), 1, 500) AS query_summary,
       substring(response_text, 1, 1000) AS response_summary,
       tools_invoked, evidence AS retrieval_sources, CAST(NULL AS INTEGER) AS member_count_in_scope,
       confidence_level, human_review_required,
       CASE WHEN human_review_required THEN 'PENDING' WHEN NOT human_review_required THEN 'NOT_REQUIRED' END AS human_review_status,
       CAST(floor(date_diff('microsecond', request_ts, response_ts) / 1000) AS INTEGER) AS latency_ms, token_count
FROM replies
