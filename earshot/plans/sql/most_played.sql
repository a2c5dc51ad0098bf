-- The most played tracks of each category, which get lists.
SELECT category AS cat_id, id AS track_id,
    row_number() OVER (PARTITION BY category ORDER BY play_count DESC NULLS LAST, id) - 1 AS track_rank
FROM tracks
WHERE category IS NOT NULL
QUALIFY track_rank < 20000
