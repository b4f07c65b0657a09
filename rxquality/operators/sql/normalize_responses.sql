-- Each raw reply decoded with defaults for absent keys; explicit nulls stay NULL.
WITH {{decoded}}
SELECT audit_id, is_obj AS is_json_object, response_text, confidence_level, human_review_required,
       tools_invoked, evidence, caveats
FROM replies
