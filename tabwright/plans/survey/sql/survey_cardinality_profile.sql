WITH seen AS (
    SELECT column_name, answer, min(row_id) AS first_seen
    FROM (SELECT * REPLACE (regexp_replace(programme, ' +$', '') AS programme) FROM survey_answers)
    UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    GROUP BY ALL
)
SELECT column_name, count(*) AS n_distinct, CASE WHEN count(*) < 6 THEN list(answer ORDER BY first_seen) END AS answers
FROM seen
GROUP BY column_name
