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
    SELECT age::DOUBLE AS age,
           CASE WHEN regexp_full_match(neighbours, number) AND isfinite(try_cast(neighbours AS DOUBLE))
                THEN try_cast(neighbours AS DOUBLE) END AS neighbours,
           CASE WHEN regexp_full_match(stress, number) AND try_cast(stress AS DOUBLE) BETWEEN 0 AND 100
                THEN try_cast(stress AS DOUBLE) END AS stress
    FROM forms
)
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_nulls,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM readable
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
