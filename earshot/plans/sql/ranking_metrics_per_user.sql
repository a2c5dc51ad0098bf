WITH placed AS (
    SELECT user_id, liked, row_number() OVER best AS place, count(*) FILTER (liked) OVER best AS found
    FROM {{scored_likes}}
    WINDOW best AS (PARTITION BY user_id ORDER BY score DESC, song_id)
)
SELECT user_id, count(*) AS n_pairs, count(*) FILTER (liked) AS n_positive,
    count(*) FILTER (liked AND place <= 10) / 10 AS precision_at_10,
    sum(if(liked AND place <= 10, found / place, 0)) / nullif(least(n_positive, 10), 0) AS average_precision_at_10
FROM placed
GROUP BY user_id
