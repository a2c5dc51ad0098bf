SELECT DISTINCT user_id, song_id, rating, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY song_id) - 1 AS song_index
FROM song_plays SEMI JOIN {{song_links_load}} USING (song_id)
WHERE rating IS NOT NULL
