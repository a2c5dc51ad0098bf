SELECT category, category_name, count(*) AS n_tracks, count(*) FILTER (track_tags <> '') AS n_tagged,
    count(DISTINCT announcer_id) AS n_announcers, min(t.id) AS min_id, max(t.id) AS max_id
FROM tracks t LEFT JOIN categories c ON c.id = t.category
GROUP BY ALL
