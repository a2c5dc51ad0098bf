SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS headline_no, fields[4] AS title,
    regexp_extract_all(fields[4], '[^[:space:]]+') AS words
FROM {{csv_lines}}
WHERE file_kind = 'headlines' AND line_no > 0 AND len(fields) = 4
