SELECT list_kind, cat_id, track_id, track_rank, similar_tracks
FROM {{list_lines}}
QUALIFY row_number() OVER (PARTITION BY list_kind, cat_id, track_id ORDER BY file_path, track_rank) = 1
