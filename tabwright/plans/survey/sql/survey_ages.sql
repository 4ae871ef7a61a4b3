WITH typed AS (
    SELECT *, string_split(birthday, '.') AS part FROM survey_answers
), forms AS (
    SELECT *, CASE WHEN contains(birthday, '0000') THEN NULL
                   WHEN regexp_full_match(birthday, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   THEN coalesce(try_cast(concat_ws('-', part[3], part[2], part[1]) AS DATE),
                                 try_cast(concat_ws('-', part[3], part[1], part[2]) AS DATE))
                   WHEN regexp_full_match(birthday, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
                   THEN try_cast(replace(birthday, '.', '-') AS DATE) END AS birth_date,
           (2020 - year(birth_date) - (strftime(birth_date, '%m-%d') > '04-08')::INT)::INT AS age
    FROM typed
)
SELECT row_id, birth_date, age FROM forms
