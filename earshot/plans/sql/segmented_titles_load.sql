WITH lines AS (
    SELECT file_path, line_no, string_split(line_text, '，') AS pieces, replace(pieces[1], ' ', '') AS digits
    FROM file_lines
    WHERE file_kind = 'titles'
)
SELECT try_cast(digits AS BIGINT) AS track_id, regexp_extract_all(pieces[2], '[^[:space:]]+') AS words
FROM lines
WHERE len(pieces) >= 2 AND regexp_full_match(digits, '-?\d+') AND track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_path DESC, line_no DESC) = 1
