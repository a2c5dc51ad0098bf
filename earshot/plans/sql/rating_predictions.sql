WITH scored AS (
    SELECT user_id, song_id, list_dot_product(u.factors, s.factors) AS prediction
    FROM (SELECT DISTINCT user_id, song_id FROM star_ratings)
    LEFT JOIN starter_factors u ON u.side = 'user' AND u.entity_id = user_id
    LEFT JOIN starter_factors s ON s.side = 'song' AND s.entity_id = song_id
)
SELECT *,
    (prediction - min(prediction) OVER ()) / nullif(max(prediction) OVER () - min(prediction) OVER (), 0) AS scaled
FROM scored
