WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_songs FROM {{scored_likes}}
), ranked AS (
    SELECT min_songs, liked, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scored JOIN (VALUES (1), (5), (20), (50)) AS levels(min_songs) ON n_songs >= min_songs
    WINDOW rising AS (PARTITION BY min_songs ORDER BY score)
)
SELECT min_songs, count(*) FILTER (liked) AS n_positive, count(*) FILTER (NOT liked) AS n_negative,
    (avg(mid_rank) FILTER (liked) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY min_songs
