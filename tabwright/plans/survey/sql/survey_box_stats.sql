WITH typed AS (
    SELECT * REPLACE (regexp_replace(programme, ' +$', '') AS programme), string_split(birthday, '.') AS part,
           ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number
    FROM survey_answers
), forms AS (
    SELECT *, CASE WHEN contains(birthday, '0000') THEN NULL
                   WHEN regexp_full_match(birthday, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   THEN coalesce(try_cast(concat_ws('-', part[3], part[2], part[1]) AS DATE),
                                 try_cast(concat_ws('-', part[3], part[1], part[2]) AS DATE))
                   WHEN regexp_full_match(birthday, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
                   THEN try_cast(replace(birthday, '.', '-') AS DATE) END AS birth_date,
           (2020 - year(birth_date) - (strftime(birth_date, '%m-%d') > '04-08')::INT)::INT AS age
    FROM typed
), readable AS (
    SELECT programme, gender, nullif(age, 0)::DOUBLE AS age,
           CASE WHEN regexp_full_match(stress, number) AND try_cast(stress AS DOUBLE) BETWEEN 0 AND 100
                THEN try_cast(stress AS DOUBLE) END AS stress
    FROM forms
), measured AS (
    FROM (
        SELECT unnest(['stress_by_programme', 'stress_by_gender', 'age_by_gender']) AS chart,
               unnest([programme, gender, gender]) AS group_value, unnest([stress, stress, age]) AS value
        FROM readable
    )
    WHERE group_value IS NOT NULL
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured WHERE value IS NOT NULL
    WINDOW box AS (PARTITION BY chart, group_value)
)
SELECT chart, group_value, count(*) AS n_values,
       min(q1) AS q1, quantile_cont(value, 0.5) AS median, min(q3) AS q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY chart, group_value
