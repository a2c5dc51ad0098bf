WITH RECURSIVE lines AS (
    SELECT file_path, line_no, string_split(line_text, '|') AS pieces, try_cast(pieces[1] AS BIGINT) AS id
    FROM file_lines
    WHERE file_kind = 'category_edits' AND regexp_full_match(line_text, '-?\d+\|[^|]*\|(new|rename)')
), edits AS (
    SELECT id, pieces[2] AS new_name, pieces[3] AS action,
        row_number() OVER (PARTITION BY id ORDER BY file_path, line_no) AS turn
    FROM lines
    WHERE id IS NOT NULL
), history AS (
    SELECT id, category_name, 0::BIGINT AS turn FROM (SELECT DISTINCT id FROM edits) FULL JOIN categories USING (id)
    UNION ALL
    SELECT e.id, if((action = 'new') = (category_name IS NULL), new_name, category_name), e.turn
    FROM history h JOIN edits e ON e.id = h.id AND e.turn = h.turn + 1
)
SELECT id, arg_max(category_name, turn) AS category_name, id NOT IN (SELECT id FROM categories) AS is_new
FROM history
WHERE category_name IS NOT NULL
GROUP BY id
