WITH pairs AS (
    SELECT user_id, song_id, max(rating) AS rating, max(max(rating)) OVER (PARTITION BY user_id) AS user_max
    FROM song_plays
    WHERE rating IS NOT NULL
    GROUP BY user_id, song_id
)
SELECT *, if(user_max <= 1, 1, 1 + 4 * (rating - 1) / (user_max - 1)) AS scaled_rating FROM pairs
