WITH entries AS (
    SELECT cat_id, track_id, unnest(similar_tracks) AS id, generate_subscripts(similar_tracks, 1) AS pos
    FROM {{similarity_match_upsert}}
), queues AS (
    SELECT track_id, id, row_number() OVER (PARTITION BY track_id ORDER BY cat_id DESC, pos) AS turn
    FROM entries SEMI JOIN tracks USING (id)
), firsts AS (
    SELECT user_id, id, turn, place AS seed_place, track_id AS seed_track_id
    FROM {{latest_views}} JOIN queues USING (track_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY turn, place) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY turn, seed_place))::INT AS place, id AS track_id,
    seed_track_id, track_title, cover_url_large, play_url_64, announcer_nickname
FROM firsts JOIN tracks USING (id)
