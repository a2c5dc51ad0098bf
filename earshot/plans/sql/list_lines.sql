-- The good lines of the list files that are not retired.
WITH lines AS (
    SELECT file_path, line_no, regexp_extract_all(line_text, '[^[:space:]]+') AS pieces,
        regexp_extract(
            file_path, '(?:^|/)audio_track_similarity_cat_(-?\d+)_(album|tag|match)\.csv$', ['category', 'kind']
        ) AS named
    FROM file_lines
    WHERE file_kind = 'lists' AND NOT contains(file_path, 'back_up')
), parsed AS (
    SELECT *, [try_cast(p AS BIGINT) FOR p IN pieces IF regexp_full_match(p, '-?\d+')] AS ids FROM lines
)
SELECT file_path, named.kind AS list_kind, try_cast(named.category AS BIGINT) AS cat_id, ids[1] AS track_id,
    line_no AS track_rank, ids[2:] AS similar_tracks
FROM parsed
WHERE cat_id IS NOT NULL AND len(pieces) > 0 AND list_count(ids) = len(pieces)
