WITH answers AS (
    SELECT request_key AS song_id, endpoint, response_id,
        CASE
            WHEN NOT json_valid(body) THEN NULL
            WHEN endpoint = 'search_a' THEN json_extract_string(
                json_extract(body, '$.tracks.items[0]'),
                ['$.name', '$.id', '$.artists[0].name', '$.artists[0].id', '$.external_urls.web',
                 '$.album.name', '$.album.id', '$.album.images[0].url'])
            ELSE json_extract_string(
                json_extract(body, '$.response.searchResults.searchResult.track'),
                ['$.title', '$."@id"', '$.artist.name', '$.artist."@id"', '$.artist.url',
                 '$.release.title', '$.release."@id"', '$.release.image'])
        END AS link
    FROM api_responses
    WHERE endpoint IN ('search_a', 'search_b')
), hits AS (
    SELECT * FROM answers
    WHERE list_count(link) = 8
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY endpoint, response_id) = 1
)
SELECT song_id, endpoint, link[1] AS track_title, link[2] AS track_id, link[3] AS artist_name, link[4] AS artist_id,
    link[5] AS artist_url, link[6] AS release_title, link[7] AS release_id, link[8] AS release_image
FROM (SELECT DISTINCT song_id FROM answers) LEFT JOIN hits USING (song_id)
