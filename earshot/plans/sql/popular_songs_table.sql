SELECT song_id, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, song_id) AS place
FROM song_plays SEMI JOIN {{song_links_load}} USING (song_id)
GROUP BY song_id
