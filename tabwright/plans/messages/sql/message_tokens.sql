SELECT row_id, tokens, list_filter(tokens, lambda token: NOT list_contains(words, token)) AS kept_tokens,
       regexp_replace(lower(text), '[^\p{L}\p{N}_\t-\r\x{85}\p{Z}]', '', 'g') AS normalised_text
FROM (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\t-\r\x{85}\p{Z}]+') AS tokens,
           (SELECT coalesce(list(word), []) FROM stop_words) AS words
    FROM messages
)
