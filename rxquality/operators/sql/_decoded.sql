-- Raw replies decoded: object or not, keys present, typed values.
decoded AS (
    SELECT *, CASE WHEN is_obj THEN raw_response END AS obj,
           CASE WHEN is_obj THEN json_keys(CASE WHEN is_obj THEN raw_response END) END AS keys
    FROM (SELECT c.*,
                 coalesce(CASE WHEN json_valid(raw_response)
                               THEN json_type(CASE WHEN json_valid(raw_response) THEN raw_response END) = 'OBJECT'
                          END, false) AS is_obj
          FROM agent_calls c)
),
replies AS (
    SELECT *,
           CASE WHEN raw_response IS NULL THEN 'No response received.'
                WHEN NOT is_obj THEN raw_response
                WHEN list_contains(keys, 'response_text') THEN obj ->> '$.response_text'
                ELSE raw_response END AS response_text,
           CASE WHEN is_obj AND list_contains(keys, 'confidence_level') THEN obj ->> '$.confidence_level'
                ELSE 'UNKNOWN' END AS confidence_level,
           CASE WHEN is_obj AND list_contains(keys, 'human_review_required')
                THEN CAST(obj ->> '$.human_review_required' AS BOOLEAN) ELSE true END AS human_review_required,
           CASE WHEN is_obj AND list_contains(keys, 'tools_invoked')
                THEN CAST(json_extract(obj, '$.tools_invoked') AS VARCHAR[]) ELSE [] END AS tools_invoked,
           CASE WHEN is_obj AND list_contains(keys, 'evidence')
                THEN CAST(json_extract(obj, '$.evidence') AS STRUCT(source VARCHAR, excerpt VARCHAR)[])
                ELSE [] END AS evidence,
           CASE WHEN is_obj AND list_contains(keys, 'caveats')
                THEN CAST(json_extract(obj, '$.caveats') AS VARCHAR[]) ELSE [] END AS caveats
    FROM decoded
)
