WITH keys (table_name, column_name, hot_key) AS (
    SELECT 'star_ratings', 'user_id', user_id::VARCHAR FROM star_ratings
    UNION ALL SELECT 'star_ratings', 'song_id', song_id::VARCHAR FROM star_ratings
    UNION ALL SELECT 'song_plays', 'user_id', user_id FROM song_plays
    UNION ALL SELECT 'song_plays', 'song_id', song_id FROM song_plays
    UNION ALL SELECT 'affinity_log', 'user_id', user_id FROM affinity_log
    UNION ALL SELECT 'affinity_log', 'track_id', track_id::VARCHAR FROM affinity_log
    UNION ALL SELECT 'tracks', 'track_title', unnest(regexp_extract_all(track_title, '[^[:space:]]+')) FROM tracks
)
SELECT *, count(*) AS n_rows, count(*) / (sum(count(*)) OVER (PARTITION BY table_name, column_name))::DOUBLE AS share
FROM keys
GROUP BY table_name, column_name, hot_key
QUALIFY share >= 1e-2 AND n_rows > 1 AND hot_key IS NOT NULL
