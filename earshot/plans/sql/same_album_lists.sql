SELECT cat_id, track_id, track_rank, coalesce(
    list(other.id ORDER BY other.play_count DESC NULLS LAST, other.id) FILTER (other.id <> track_id), []
) AS similar_tracks
FROM {{most_played}}
JOIN tracks own ON own.id = track_id
LEFT JOIN tracks other ON other.subordinated_album_id = own.subordinated_album_id
GROUP BY ALL
