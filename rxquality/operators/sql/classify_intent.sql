-- Routed agent per call: a non-blank forced agent wins, otherwise ordered patterns.
WITH t AS (
    SELECT audit_id, forced_agent,
           coalesce(trim(forced_agent, ' \t\n\r' || chr(11) || chr(12)), '') <> '' AS forced,
           lower(coalesce(message_text, '')) AS m
    FROM agent_calls
)
SELECT audit_id,
       CASE WHEN forced THEN forced_agent
            WHEN regexp_matches(m, '(why was|explain why|audit|compliance|explainability|transparency)|how was .*(flagged|scored|recommended|calculated)|evidence (for|behind|supporting) .*(decision|flag|recommendation)')
                 THEN 'AUDIT_EXPLAINABILITY_AGENT'
            WHEN regexp_matches(m, '(performance|trend|measure rate|star rating)|how (is|are|did|does) .*(contract|plan|region|provider) (perform|doing|trend)|(compare|benchmark|target|improvement opportunity)|(year.over.year|yoy|prior year|historical)')
                 THEN 'STARS_PERFORMANCE_ANALYTICS_AGENT'
            WHEN regexp_matches(m, 'what (is|does|are) .*(measure|numerator|denominator|exclusion|threshold)|explain .*(measure|hrm|ddi|supd|pdc|mtm|cmr)|how (is|does) .*(measure|star|rating) (calculated|work|defined)|(denominator|numerator|exclusion) logic|measure (definition|spec|change|version)')
                 THEN 'MEASURE_INTERPRETATION_AGENT'
            WHEN regexp_matches(m, '(gap|at.risk|medication safety)|(which|what|show) members? .*(risk|gap|open|flagged)|(hrm|ddi|pdc|supd|mtm) (gap|risk|fail|not meeting)|members? (with|at|who) .*(risk|gap|flag)|(detect|identify|find) .*(gap|risk|safety issue)')
                 THEN 'PATIENT_SAFETY_GAP_DETECTION_AGENT'
            WHEN regexp_matches(m, '(recommend|intervention|outreach|action|what should)|(cmr|tmr|pharmacist)|(formulary|alternative|switch|change) .*(medication|drug|therapy)|(next step|action plan|care plan|engagement)')
                 THEN 'OUTREACH_RECOMMENDATION_AGENT'
            ELSE 'MEASURE_INTERPRETATION_AGENT' END AS routed_agent,
       forced
FROM t
