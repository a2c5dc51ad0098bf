SELECT song_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM star_ratings
GROUP BY song_id
