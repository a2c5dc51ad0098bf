SELECT fields[1] AS song_id, fields[2] AS track_title, fields[3] AS track_id, fields[4] AS artist_name,
    fields[5] AS artist_id, fields[6] AS artist_url, fields[7] AS release_title, fields[8] AS release_id,
    fields[9] AS release_image
FROM {{csv_lines}}
WHERE file_kind = 'links' AND len(fields) = 9 AND fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_path, line_no) = 1
