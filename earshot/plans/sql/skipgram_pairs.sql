WITH kept AS (
    SELECT id, token, row_number() OVER (PARTITION BY id ORDER BY pos) AS place
    FROM {{track_tokens}} SEMI JOIN {{corpus_vocabulary}} USING (token)
), around AS (
    SELECT id, token AS centre, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place FROM kept
)
SELECT centre, token AS context, count(*) AS n FROM around JOIN kept USING (id, place) GROUP BY ALL
