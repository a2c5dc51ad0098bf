-- The fields of the well-formed lines of all CSV files. In the pattern, ~ stands for the separator.
WITH lines AS (
    SELECT *, if(file_kind = 'catalogue', '|', ',') AS separator,
        replace('("(?:[^"]|"")*"|[^"~][^~]*|)[~]', '~', separator) AS field
    FROM file_lines
    WHERE file_kind IN ('catalogue', 'links', 'headlines')
)
SELECT file_kind, file_path, line_no, [
    if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
    FOR f IN regexp_extract_all(line_text || separator, field, 1)
] AS fields
FROM lines
WHERE regexp_full_match(line_text || separator, '(?:' || field || ')+')
