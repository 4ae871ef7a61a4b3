WITH texts AS (
    SELECT row_id, label, regexp_extract_all(coalesce(text, ''), '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM messages
), priors AS (
    SELECT label, count(*) AS label_messages, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM texts WHERE label IN ('ham', 'spam') GROUP BY label
), counts AS (
    SELECT label, token, count(*) AS n_occurrences
    FROM (SELECT label, unnest(tokens) AS token FROM texts WHERE label IN ('ham', 'spam'))
    GROUP BY ALL
)
SELECT label, token, n_occurrences, label_messages FROM counts JOIN priors USING (label)
