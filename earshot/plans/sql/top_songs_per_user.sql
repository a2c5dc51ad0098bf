SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, song_id))::INT AS place,
    song_id, score
FROM {{all_scores}}
QUALIFY place <= 10
