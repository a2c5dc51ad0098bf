SELECT token, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS token_index
FROM {{track_tokens}}
GROUP BY token
HAVING count(*) >= 5
