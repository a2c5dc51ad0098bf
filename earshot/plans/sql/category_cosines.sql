-- For every known word and listed category, the highest cosine with a known word of the category's name.
WITH known AS {{known_words}}, names AS (
    SELECT id AS category, unnest(regexp_extract_all(category_name, '[^[:space:],]+')) AS token
    FROM categories
    WHERE topic_of IS NULL
)
SELECT word.token, category, max(list_cosine_similarity(word.vec, named.vec)) AS cosine
FROM names JOIN known named USING (token), known word
GROUP BY ALL
