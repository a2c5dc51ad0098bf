WITH lines AS (
    SELECT file_path, line_no, regexp_extract_all(line_text, '[^[:space:]]+') AS pieces
    FROM file_lines
    WHERE file_kind = 'vectors'
), parsed AS (
    SELECT *, [try_cast(p AS DOUBLE) FOR p IN pieces[2:] IF regexp_full_match(p, '[-+.\deE]+')] AS vec FROM lines
)
SELECT pieces[1] AS token, vec
FROM parsed
WHERE len(pieces) = 401 AND len([v FOR v IN vec IF isfinite(v)]) = 400
QUALIFY row_number() OVER (PARTITION BY pieces[1] ORDER BY file_path DESC, line_no DESC) = 1
