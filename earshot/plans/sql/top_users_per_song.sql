SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY round(score, 6) DESC, user_id))::INT AS place,
    user_id, score
FROM {{all_scores}}
QUALIFY place <= 10
