-- Every line that is not a heading, with its words and, if the first three are known, the four best guesses.
WITH known AS (
    SELECT token, [v / length FOR v IN vec] AS vec
    FROM (SELECT *, sqrt(list_dot_product(vec, vec)) AS length FROM {{known_words}})
), lines AS (
    SELECT file_path, line_no, regexp_extract_all(lower(line_text), '[^[:space:]]+') AS words
    FROM file_lines
    WHERE file_kind = 'analogies' AND NOT starts_with(line_text, ':')
), targets AS MATERIALIZED (
    SELECT file_path, line_no, [v[1] + v[2] - v[3] FOR v IN list_zip(c.vec, b.vec, a.vec)] AS target
    FROM lines JOIN known a ON a.token = words[1] JOIN known b ON b.token = words[2] JOIN known c ON c.token = words[3]
), guesses AS (
    SELECT file_path, line_no, min_by(token, (-round(list_dot_product(target, vec), 6), token), 4) AS guesses
    FROM targets, known
    GROUP BY ALL
)
SELECT * FROM lines LEFT JOIN guesses USING (file_path, line_no)
