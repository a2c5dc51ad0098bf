SELECT subordinated_album_id AS album_id,
    row_number() OVER (PARTITION BY subordinated_album_id ORDER BY play_count DESC NULLS LAST, id) AS place,
    id AS track_id, count(*) OVER (PARTITION BY subordinated_album_id) AS n_tracks
FROM tracks
WHERE subordinated_album_id IS NOT NULL
