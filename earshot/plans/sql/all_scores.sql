-- The starter model's score of every user for every song.
SELECT u.entity_id AS user_id, s.entity_id AS song_id, list_dot_product(u.factors, s.factors) AS score
FROM starter_factors u, starter_factors s
WHERE u.side = 'user' AND s.side = 'song'
