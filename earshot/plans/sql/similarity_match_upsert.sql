SELECT cat_id, track_id, track_rank, similar_tracks
FROM {{list_lines}}
WHERE list_kind = 'match'
QUALIFY row_number() OVER (PARTITION BY cat_id, track_id ORDER BY file_path DESC, track_rank DESC) = 1
