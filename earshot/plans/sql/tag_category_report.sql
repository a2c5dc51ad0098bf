WITH closest AS (
    SELECT id, max(cosine) AS closeness
    FROM (SELECT id, category, unnest(regexp_extract_all(track_tags, '[^[:space:],]+')) AS token FROM tracks)
    JOIN {{category_cosines}} USING (token, category)
    GROUP BY id
)
SELECT category, category_name, count(*) AS n_tracks, count(closeness) AS n_scored,
    round(avg(closeness), 6) AS mean_closeness, round(max(closeness), 6) AS max_closeness,
    round(min(closeness), 6) AS min_closeness
FROM tracks LEFT JOIN closest USING (id) JOIN categories c ON c.id = category AND topic_of IS NULL
GROUP BY ALL
