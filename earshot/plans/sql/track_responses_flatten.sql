WITH responses AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.tracks[*]') END AS records
    FROM api_responses
    WHERE endpoint = 'tracks'
), records AS (
    SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS r FROM responses
)
SELECT
    response_id,
    pos,
    (r->>'id')::BIGINT AS id,
    r->>'kind' AS kind,
    replace(replace(r->>'track_title', e'\r\n', ''), '|', '') AS track_title,
    replace(replace(r->>'track_tags', e'\r\n', ''), '|', '') AS track_tags,
    replace(replace(r->>'track_intro', e'\r\n', ''), '|', '') AS track_intro,
    (r->>'category_id')::BIGINT AS category,
    r->>'cover_url_small' AS cover_url_small,
    r->>'cover_url_middle' AS cover_url_middle,
    r->>'cover_url_large' AS cover_url_large,
    (r->>'$.announcer.id')::BIGINT AS announcer_id,
    replace(replace(r->>'$.announcer.nickname', e'\r\n', ''), '|', '') AS announcer_nickname,
    r->>'$.announcer.avatar_url' AS announcer_avatar_url,
    CASE r->>'$.announcer.is_verified' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS announcer_is_verified,
    (r->>'duration')::DOUBLE AS duration,
    (r->>'play_count')::BIGINT AS play_count,
    (r->>'favorite_count')::BIGINT AS favorite_count,
    (r->>'comment_count')::BIGINT AS comment_count,
    (r->>'download_count')::BIGINT AS download_count,
    r->>'play_url_32' AS play_url_32,
    (r->>'play_size_32')::BIGINT AS play_size_32,
    r->>'play_url_64' AS play_url_64,
    (r->>'play_size_64')::BIGINT AS play_size_64,
    r->>'download_url' AS download_url,
    (r->>'$.subordinated_album.id')::BIGINT AS subordinated_album_id,
    replace(replace(r->>'$.subordinated_album.album_title', e'\r\n', ''), '|', '') AS subordinated_album_album_title,
    r->>'$.subordinated_album.cover_url_small' AS subordinated_album_cover_url_small,
    r->>'$.subordinated_album.cover_url_middle' AS subordinated_album_cover_url_middle,
    r->>'$.subordinated_album.cover_url_large' AS subordinated_album_cover_url_large,
    (r->>'source')::INT AS source_type,
    (r->>'updated_at')::BIGINT AS updated_at,
    (r->>'created_at')::BIGINT AS created_at
FROM records
