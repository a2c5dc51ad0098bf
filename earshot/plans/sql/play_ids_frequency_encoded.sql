WITH users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_index
    FROM song_plays WHERE rating IS NOT NULL GROUP BY user_id
), songs AS (
    SELECT song_id, row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS song_index
    FROM song_plays WHERE rating IS NOT NULL GROUP BY song_id
)
SELECT DISTINCT user_id, song_id, user_index, song_index
FROM song_plays JOIN users USING (user_id) JOIN songs USING (song_id)
