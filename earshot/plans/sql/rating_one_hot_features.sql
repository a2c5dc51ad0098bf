WITH numbered AS (
    SELECT side, entity_id, row_number() OVER (ORDER BY side DESC, entity_id) - 1 AS slot
    FROM starter_factors
    WHERE side IN ('user', 'song')
), encoded AS (
    SELECT p.*, (SELECT count(*) FROM numbered) AS last_slot, [n FOR n IN [u.slot, s.slot] IF n IS NOT NULL] AS known
    FROM {{rated_stars}} p
    LEFT JOIN numbered u ON u.side = 'user' AND u.entity_id = user_id
    LEFT JOIN numbered s ON s.side = 'song' AND s.entity_id = song_id
)
SELECT user_id, song_id, last_slot + 1 AS vector_size, known || [last_slot] AS slots,
    [1e0 FOR n IN known] || [rating] AS slot_values
FROM encoded
