WITH lists AS (
    SELECT *, (SELECT count(*) FROM unnest(similar_tracks) AS member(id) ANTI JOIN tracks USING (id)) AS n_unknown
    FROM {{similarity_tables_publish}}
)
SELECT list_kind, cat_id, category_name, count(*) AS n_lists, count(*) FILTER (len(similar_tracks) = 0) AS n_empty,
    count(*) FILTER (track_id NOT IN (SELECT id FROM tracks)) AS n_unknown_sources,
    sum(len(similar_tracks))::BIGINT AS n_members, sum(n_unknown)::BIGINT AS n_unknown_members
FROM lists LEFT JOIN categories ON id = cat_id
GROUP BY list_kind, cat_id, category_name
