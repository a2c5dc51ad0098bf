WITH reached AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
        count(*) FILTER (liked) OVER falling AS true_pos, count(*) FILTER (NOT liked) OVER falling AS false_pos
    FROM {{scored_likes}}
    WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, true_pos / (true_pos + false_pos) AS precision_value, true_pos / nullif(max(true_pos) OVER (), 0) AS recall,
    false_pos / nullif(max(false_pos) OVER (), 0) AS false_pos_rate
FROM reached
UNION ALL
SELECT 0, NULL, 0, 0, 1, 0, 0
