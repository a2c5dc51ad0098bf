WITH documents AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses WHERE endpoint = 'album'
), albums AS (
    SELECT response_id, json_extract(body, '$.data[*]') AS records FROM documents WHERE (body->>'ret') = '0'
), records AS (
    SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS r FROM albums
)
SELECT
    response_id,
    pos,
    coalesce(r->>'trackId', 'NA') AS track_id,
    coalesce(r->>'uid', 'NA') AS uid,
    coalesce(r->>'title', 'NA') AS title,
    coalesce(r->>'albumTitle', 'NA') AS album_title,
    coalesce(r->>'albumId', 'NA') AS album_id,
    coalesce(r->>'albumImage', 'NA') AS album_image,
    coalesce(r->>'duration', 'NA') AS duration,
    CASE r->>'isPaid' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE 'NA' END AS is_paid,
    coalesce(r->>'playUrl32', 'NA') AS play_url_32,
    coalesce(r->>'playUrl64', 'NA') AS play_url_64,
    coalesce(r->>'downloadUrl', 'NA') AS download_url,
    coalesce(r->>'playPathAacv164', 'NA') AS play_path_aac_164,
    coalesce(r->>'playPathAacv224', 'NA') AS play_path_aac_224
FROM records
