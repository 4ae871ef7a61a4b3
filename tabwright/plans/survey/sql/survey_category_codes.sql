WITH mentions AS (
    SELECT row_id, unnest(['programme', 'chocolate', 'good_day', 'good_day']) AS dictionary,
           unnest([0, 0, 0, 1]) AS turn,
           unnest([regexp_replace(programme, ' +$', ''), chocolate, good_day_1, good_day_2]) AS answer
    FROM survey_answers
), codes AS (
    SELECT dictionary, (row_number() OVER (PARTITION BY dictionary ORDER BY min((turn, row_id))) - 1)::INT AS code,
           answer
    FROM mentions GROUP BY dictionary, answer
)
FROM codes
