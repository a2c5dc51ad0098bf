WITH records AS (
    SELECT file_path, line_no, fields AS texts,
        [if(regexp_full_match(f, '-?\d+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS integers
    FROM {{csv_lines}}
    WHERE file_kind = 'catalogue' AND len(fields) = 31
)
SELECT
    integers[1] AS id,
    texts[2] AS kind,
    texts[3] AS track_title,
    texts[4] AS track_tags,
    texts[5] AS track_intro,
    integers[6] AS category,
    texts[7] AS cover_url_small,
    texts[8] AS cover_url_middle,
    texts[9] AS cover_url_large,
    integers[10] AS announcer_id,
    texts[11] AS announcer_nickname,
    texts[12] AS announcer_avatar_url,
    texts[13] AS announcer_is_verified,
    CASE WHEN regexp_full_match(texts[14], '[-+.\deE]+') AND isfinite(try_cast(texts[14] AS DOUBLE))
        THEN try_cast(texts[14] AS DOUBLE) END AS duration,
    integers[15] AS play_count,
    integers[16] AS favorite_count,
    integers[17] AS comment_count,
    integers[18] AS download_count,
    texts[19] AS play_url_32,
    integers[20] AS play_size_32,
    texts[21] AS play_url_64,
    integers[22] AS play_size_64,
    texts[23] AS download_url,
    integers[24] AS subordinated_album_id,
    texts[25] AS subordinated_album_album_title,
    texts[26] AS subordinated_album_cover_url_small,
    texts[27] AS subordinated_album_cover_url_middle,
    texts[28] AS subordinated_album_cover_url_large,
    try_cast(integers[29] AS INT) AS source_type,
    integers[30] AS updated_at,
    integers[31] AS created_at
FROM records
WHERE integers[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY integers[1] ORDER BY file_path, line_no) = 1
