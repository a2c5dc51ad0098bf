-- Every token of every track's text, with its position.
WITH texts AS (
    SELECT id, regexp_extract_all(
        concat_ws(' ', track_title, track_tags, track_intro, announcer_nickname, subordinated_album_album_title),
        '[^[:space:],]+'
    ) AS tokens
    FROM tracks
)
SELECT id, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token FROM texts
