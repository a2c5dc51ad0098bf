WITH seeds AS (
    SELECT user_id, list(track_id ORDER BY place) AS seed_tracks FROM {{latest_views}} GROUP BY user_id
), feeds AS (
    SELECT user_id, list(track_id ORDER BY place) AS feed_tracks FROM {{history_recommendations}} GROUP BY user_id
)
SELECT user_id, seed_tracks, coalesce(feed_tracks, []) AS feed_tracks FROM seeds LEFT JOIN feeds USING (user_id)
