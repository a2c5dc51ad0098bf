WITH spellings AS (
    SELECT song_id, [title, artist_name] AS texts
    FROM song_plays
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title NULLS LAST, artist_name NULLS LAST) = 1
), without_parentheses AS (
    SELECT song_id, [
        if(contains(t, '(') AND contains(t, ')'), regexp_replace(t, '[[:space:]]*\([^(]*$', ''), t) FOR t IN texts
    ] AS texts
    FROM spellings
), without_brackets AS (
    SELECT song_id, [
        if(contains(t, '[') AND contains(t, ']'), regexp_replace(t, '[[:space:]]*\[[^\[]*$', ''), t) FOR t IN texts
    ] AS texts
    FROM without_parentheses
)
SELECT song_id, replace(texts[1], '''', '') AS search_title, replace(texts[2], '''', '') AS search_artist
FROM without_brackets
