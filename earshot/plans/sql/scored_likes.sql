-- The rated pairs that the starter model can score, and whether the user likes the song.
SELECT user_id, song_id, round(list_dot_product(u.factors, s.factors), 6) AS score, rating >= 4 AS liked
FROM {{rated_stars}}
JOIN starter_factors u ON u.side = 'user' AND u.entity_id = user_id
JOIN starter_factors s ON s.side = 'song' AND s.entity_id = song_id
