SELECT * EXCLUDE (pos)
FROM (SELECT * FROM tracks UNION ALL BY NAME SELECT * FROM {{track_responses_flatten}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, response_id DESC NULLS LAST, pos DESC
) = 1
