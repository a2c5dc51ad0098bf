WITH known AS {{known_words}}, pool AS (
    SELECT c.id AS cat_id, t.id AS track_id, topic_word, track_title,
        row_number() OVER (PARTITION BY c.id ORDER BY play_count DESC NULLS LAST, t.id) AS popularity
    FROM categories c JOIN tracks t ON category = topic_of AND topic_word IS NOT NULL
    QUALIFY popularity <= 200000
), closest AS (
    SELECT cat_id, track_id, round(max(list_cosine_similarity(a.vec, b.vec)), 6) AS cosine
    FROM (SELECT *, unnest(regexp_extract_all(track_title, '[^[:space:]]+')) AS word FROM pool)
    JOIN known a ON a.token = word
    JOIN known b ON b.token = topic_word
    GROUP BY ALL
)
SELECT cat_id, track_id,
    row_number() OVER (PARTITION BY cat_id ORDER BY coalesce(cosine, 0) DESC, popularity) - 1 AS track_rank,
    coalesce(cosine, 0) AS score
FROM pool LEFT JOIN closest USING (cat_id, track_id)
QUALIFY track_rank < 5000
