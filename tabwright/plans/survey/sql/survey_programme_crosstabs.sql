WITH choices (question, answers) AS (
    VALUES ('gender', ['male', 'female', 'unknown']), ('took_ml', ['yes', 'no', 'unknown']),
           ('took_ir', ['1', '0', 'unknown']), ('took_stats', ['mu', 'sigma', 'unknown']),
           ('took_db', ['ja', 'nee', 'unknown'])
), given AS (
    SELECT regexp_replace(programme, ' +$', '') AS programme, question, reply
    FROM survey_answers UNPIVOT INCLUDE NULLS (reply FOR question IN (gender, took_ml, took_ir, took_stats, took_db))
    WHERE programme IS NOT NULL
)
SELECT programme, question, answer, count(*) FILTER (reply = answer) AS n_forms, count(*) AS programme_total
FROM given JOIN (SELECT question, unnest(answers) AS answer FROM choices) USING (question)
GROUP BY ALL
