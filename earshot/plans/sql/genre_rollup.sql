WITH RECURSIVE climb AS (
    SELECT genre_id AS start_id, *, 0 AS hops FROM genres
    UNION ALL
    SELECT start_id, parent.*, hops + 1
    FROM climb JOIN genres parent ON parent.genre_id = climb.parent_genre_id
    WHERE climb.genre_level <> 1 AND hops < 3
)
SELECT song_id, s.genre_id, climb.genre_id AS root_genre_id, genre_name AS root_genre_name, hops
FROM song_attributes s LEFT JOIN climb ON start_id = s.genre_id AND genre_level = 1
