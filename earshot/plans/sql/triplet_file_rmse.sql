WITH scored AS (
    SELECT rating, list_dot_product(u.factors, s.factors) - rating AS miss
    FROM {{triplet_file_load}}
    LEFT JOIN starter_factors u ON u.side = 'user' AND u.entity_id = user_id
    LEFT JOIN starter_factors s ON s.side = 'song' AND s.entity_id = song_id
)
SELECT count(*) AS n_test, (SELECT count(*) FROM file_lines WHERE file_kind = 'triplets') - count(*) AS n_bad,
    count(miss) AS n_matched, sqrt(sum(miss * miss) / count(*)) AS rmse, sqrt(avg(miss * miss)) AS rmse_matched,
    stddev_pop(rating) AS baseline_rmse, 100 * (baseline_rmse - rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM scored
