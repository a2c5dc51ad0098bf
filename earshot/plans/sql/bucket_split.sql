SELECT *, (((user_id::HUGEINT + song_id) % 10 + 10) % 10)::INT AS bucket_no,
    CASE WHEN bucket_no <= 5 THEN 'train' WHEN bucket_no <= 7 THEN 'validation' ELSE 'test' END AS split_name
FROM {{rated_stars}}
