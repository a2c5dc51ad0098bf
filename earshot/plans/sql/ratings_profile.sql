WITH ratings AS (
    SELECT 'star_ratings' AS table_name, user_id::TEXT AS listener, song_id::TEXT AS song, rating, user_id, song_id
    FROM star_ratings
    UNION ALL
    SELECT 'song_plays', user_id, song_id, rating, NULL, NULL FROM song_plays
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, listener) AS user_rows,
        count(*) OVER (PARTITION BY table_name, song) AS song_rows
    FROM ratings
)
SELECT table_name, count(*) AS n_rows, count(*) - count(rating) AS n_null, count(DISTINCT listener) AS n_users,
    count(DISTINCT song) AS n_songs, count(DISTINCT [listener, song]) AS n_pairs, max(user_rows) AS max_user_rows,
    max(song_rows) AS max_song_rows, min(rating) AS min_rating, max(rating) AS max_rating,
    avg(rating) AS mean_rating, max(user_id) AS max_user_id, max(song_id) AS max_song_id
FROM sized
GROUP BY table_name
