WITH words AS (
    SELECT id, 'tags' AS basis, unnest(regexp_extract_all(track_tags, '[^[:space:],]+')) AS token FROM tracks
    UNION ALL
    SELECT id, 'text', token FROM {{track_tokens}}
), best AS (
    SELECT id, basis, category AS predicted, round(cosine, 6) AS similarity
    FROM words JOIN {{category_cosines}} USING (token)
    WHERE basis = 'text' OR similarity > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY basis, similarity DESC, category) = 1
)
SELECT id, category, coalesce(predicted, -1) AS predicted_category, similarity, coalesce(basis, 'none') AS basis
FROM tracks LEFT JOIN best USING (id)
WHERE category IN (SELECT id FROM categories WHERE topic_of IS NULL)
