SELECT origin, id, translate(
    concat(
        track_title, ' ', track_tags, ' ', track_intro, ' ', announcer_nickname, ' ', subordinated_album_album_title
    ),
    e'\r\n', '  '
) AS corpus_line
FROM (SELECT 'stored' AS origin, * FROM tracks UNION ALL SELECT 'crawled', * FROM {{catalogue_load}})
