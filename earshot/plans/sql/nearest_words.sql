WITH known AS {{known_words}}, closest AS (
    SELECT a.token, min({distance: -round(list_cosine_similarity(a.vec, b.vec), 6), word: b.token}, 20) AS found
    FROM known a, known b
    GROUP BY a.token
)
SELECT token, generate_subscripts(found, 1)::INT AS place, unnest(found).word AS neighbour,
    -unnest(found).distance AS cosine
FROM closest
