-- The area under the ROC curve follows from the positives' mid-ranks (Mann and Whitney).
WITH ranked AS (
    SELECT liked, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
    FROM {{scored_likes}}
), over_pairs AS (
    SELECT count(*) FILTER (liked) AS n_positive, count(*) FILTER (NOT liked) AS n_negative,
        (avg(mid_rank) FILTER (liked) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM ranked
), over_users AS (
    SELECT avg(average_precision_at_10) AS map_at_10, count(*) FILTER (n_positive > 0) AS n_users_scored,
        count(*) FILTER (n_positive = 0) AS n_users_skipped
    FROM {{ranking_metrics_per_user}}
)
SELECT * FROM over_pairs, over_users
