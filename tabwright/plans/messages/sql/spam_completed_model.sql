WITH texts AS (
    SELECT row_id, label, regexp_extract_all(coalesce(text, ''), '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM messages
), priors AS (
    SELECT label, count(*) AS label_messages, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM texts WHERE label IN ('ham', 'spam') GROUP BY label
), counts AS (
    SELECT label, token, count(*) AS n_occurrences
    FROM (SELECT label, unnest(tokens) AS token FROM texts WHERE label IN ('ham', 'spam'))
    GROUP BY ALL
), completed AS (
    SELECT label, token, coalesce(n_occurrences, 0) AS n_occurrences
    FROM (SELECT DISTINCT token, unnest(['ham', 'spam']) AS label FROM counts ANTI JOIN stop_words ON token = word)
    LEFT JOIN counts USING (label, token)
)
SELECT label, token, n_occurrences,
       ln((n_occurrences + 1) / sum(n_occurrences + 1) OVER (PARTITION BY label)) AS log_likelihood, log_prior
FROM completed JOIN priors USING (label)
