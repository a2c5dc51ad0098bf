WITH sources AS {{most_played}}, pieces AS (
    SELECT track_id, unnest(string_split(track_tags, ',')) AS tag,
        generate_subscripts(string_split(track_tags, ','), 1) AS pos
    FROM sources JOIN tracks ON id = track_id
), leaders AS (
    SELECT track_id, pos, id,
        row_number() OVER (PARTITION BY track_id, pos ORDER BY play_count DESC NULLS LAST, id) AS place
    FROM pieces JOIN tracks ON track_tags = tag AND id <> track_id
    QUALIFY place <= 10
)
SELECT cat_id, track_id, track_rank,
    coalesce(list(id ORDER BY pos, place) FILTER (id IS NOT NULL), []) AS similar_tracks
FROM sources LEFT JOIN leaders USING (track_id)
GROUP BY ALL
