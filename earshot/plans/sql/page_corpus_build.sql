WITH texts AS (
    SELECT page_id, regexp_extract_all(regexp_replace(
        coalesce(html, ''),
        '(?is)<!--.*?-->|<script(?:[\s/>].*?)</script\s*>|<style(?:[\s/>].*?)</style\s*>|<[^>]*>|&[a-z0-9#]+;',
        ' ', 'g'
    ), '\p{L}+') AS tokens
    FROM pages
)
SELECT page_id, coalesce(lower(array_to_string(tokens, ' ')), '') AS corpus_line, len(tokens) AS n_tokens FROM texts
