-- Each listener's three latest viewed tracks.
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY max(event_time) DESC, track_id))::INT AS place,
    track_id, make_timestamp(epoch_us(max(event_time))) AS last_viewed
FROM affinity_log
WHERE affinity = 0 AND user_id IS NOT NULL AND track_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, track_id
QUALIFY place <= 3
