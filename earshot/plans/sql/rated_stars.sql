-- One row per user and song with stars, holding the most.
SELECT user_id, song_id, max(rating) AS rating
FROM star_ratings
WHERE rating IS NOT NULL
GROUP BY ALL
