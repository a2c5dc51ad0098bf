SELECT count(*) AS n_tracks, count(*) FILTER (predicted_category = category AND basis <> 'none') AS n_correct,
    count(*) FILTER (basis = 'none') AS n_unpredicted, n_correct / nullif(n_tracks, 0) AS accuracy,
    sqrt(n_correct * (n_tracks - n_correct) / pow(nullif(n_tracks, 0), 3)) AS accuracy_error
FROM {{category_prediction}}
