SELECT * REPLACE (
    translate(coalesce(kind, ''), e'\r\n', '  ') AS kind,
    translate(coalesce(track_title, ''), e'\r\n', '  ') AS track_title,
    translate(coalesce(track_tags, ''), e'\r\n', '  ') AS track_tags,
    translate(coalesce(track_intro, ''), e'\r\n', '  ') AS track_intro,
    translate(coalesce(cover_url_small, ''), e'\r\n', '  ') AS cover_url_small,
    translate(coalesce(cover_url_middle, ''), e'\r\n', '  ') AS cover_url_middle,
    translate(coalesce(cover_url_large, ''), e'\r\n', '  ') AS cover_url_large,
    translate(coalesce(announcer_nickname, ''), e'\r\n', '  ') AS announcer_nickname,
    translate(coalesce(announcer_avatar_url, ''), e'\r\n', '  ') AS announcer_avatar_url,
    translate(coalesce(announcer_is_verified, ''), e'\r\n', '  ') AS announcer_is_verified,
    translate(coalesce(play_url_32, ''), e'\r\n', '  ') AS play_url_32,
    translate(coalesce(play_url_64, ''), e'\r\n', '  ') AS play_url_64,
    translate(coalesce(download_url, ''), e'\r\n', '  ') AS download_url,
    translate(coalesce(subordinated_album_album_title, ''), e'\r\n', '  ') AS subordinated_album_album_title,
    translate(coalesce(subordinated_album_cover_url_small, ''), e'\r\n', '  ') AS subordinated_album_cover_url_small,
    translate(coalesce(subordinated_album_cover_url_middle, ''), e'\r\n', '  ') AS subordinated_album_cover_url_middle,
    translate(coalesce(subordinated_album_cover_url_large, ''), e'\r\n', '  ') AS subordinated_album_cover_url_large
)
FROM tracks
WHERE tracks.track_tags <> ''
