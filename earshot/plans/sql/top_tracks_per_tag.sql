SELECT category, track_tags,
    (row_number() OVER (PARTITION BY category, track_tags ORDER BY play_count DESC NULLS LAST, id))::INT AS place,
    id, track_title, play_url_64, download_url
FROM tracks
WHERE category IS NOT NULL AND track_tags <> ''
QUALIFY place <= 10
