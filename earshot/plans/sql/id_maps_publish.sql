SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY raw_id) - 1 AS id_index
FROM (SELECT 'user' AS side, user_id AS raw_id FROM song_plays UNION SELECT 'song', song_id FROM song_plays)
