WITH lists AS {{similarity_tables_publish}}, entries AS (
    SELECT cat_id, track_id, list_position(['match', 'album', 'tag'], list_kind) AS queue,
        unnest(similar_tracks) AS id, generate_subscripts(similar_tracks, 1) AS pos
    FROM lists
), turns AS (
    SELECT *, 3 * row_number() OVER (PARTITION BY cat_id, track_id, queue ORDER BY pos) + queue AS turn
    FROM entries SEMI JOIN tracks USING (id)
    WHERE id <> track_id
), firsts AS (
    SELECT cat_id, track_id, id, min(turn) AS turn FROM turns GROUP BY ALL
)
SELECT cat_id, track_id, coalesce(list(id ORDER BY turn) FILTER (id IS NOT NULL), []) AS related_tracks
FROM (SELECT DISTINCT cat_id, track_id FROM lists) LEFT JOIN firsts USING (cat_id, track_id)
GROUP BY ALL
