WITH lines AS (
    SELECT file_path, line_no, regexp_extract_all(line_text, '[^[:space:]]+') AS pieces
    FROM file_lines
    WHERE file_kind = 'triplets'
)
SELECT file_path, line_no, try_cast(pieces[1] AS BIGINT) AS user_id, try_cast(pieces[2] AS BIGINT) AS song_id,
    try_cast(pieces[3] AS DOUBLE) AS rating
FROM lines
WHERE regexp_full_match(array_to_string(pieces[:3], ' '), '-?\d+ -?\d+ [-+.\deE]+')
    AND user_id IS NOT NULL AND song_id IS NOT NULL AND isfinite(rating)
