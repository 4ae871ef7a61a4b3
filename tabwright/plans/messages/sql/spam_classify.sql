WITH texts AS (
    SELECT row_id, label, regexp_extract_all(coalesce(text, ''), '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM messages
), priors AS (
    SELECT label, count(*) AS label_messages, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM texts WHERE label IN ('ham', 'spam') GROUP BY label
), counts AS (
    SELECT label, token, count(*) AS n_occurrences
    FROM (SELECT label, unnest(tokens) AS token FROM texts WHERE label IN ('ham', 'spam'))
    GROUP BY ALL
), model AS (
    SELECT *, ln((n_occurrences + 1) / sum(n_occurrences + 1) OVER (PARTITION BY label)) AS log_likelihood FROM counts
), known AS (
    FROM (SELECT row_id, unnest(tokens) AS token FROM texts) WHERE token IN (SELECT token FROM counts)
), evidence AS (
    SELECT row_id, label, sum(coalesce(log_likelihood, -ln((SELECT count(DISTINCT token) FROM counts)))) AS total
    FROM (SELECT *, unnest(['ham', 'spam']) AS label FROM known) LEFT JOIN model USING (label, token)
    GROUP BY ALL
), scores AS (
    SELECT texts.row_id, texts.label,
           (SELECT log_prior FROM priors WHERE label = 'ham') + coalesce(ham.total, 0) AS score_ham,
           (SELECT log_prior FROM priors WHERE label = 'spam') + coalesce(spam.total, 0) AS score_spam
    FROM texts
    LEFT JOIN evidence ham ON ham.row_id = texts.row_id AND ham.label = 'ham'
    LEFT JOIN evidence spam ON spam.row_id = texts.row_id AND spam.label = 'spam'
), decided AS (
    SELECT *, CASE greatest(score_ham, score_spam) WHEN score_ham THEN 'ham' WHEN score_spam THEN 'spam' END AS prediction
    FROM scores
)
SELECT row_id, score_ham, score_spam, prediction FROM decided WHERE label IS NULL
