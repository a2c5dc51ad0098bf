WITH uploads AS (
    SELECT id, CASE WHEN created_at BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(created_at) END AS t
    FROM tracks
)
SELECT id, t AS created_time, (isodow(t) - 1)::INT AS day_of_week, hour(t)::INT AS hour_of_day,
    year(t)::INT AS upload_year
FROM uploads
