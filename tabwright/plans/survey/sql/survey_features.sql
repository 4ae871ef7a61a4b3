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
), mentions AS (
    SELECT row_id, unnest(['programme', 'chocolate', 'good_day', 'good_day']) AS dictionary,
           unnest([0, 0, 0, 1]) AS turn,
           unnest([regexp_replace(programme, ' +$', ''), chocolate, good_day_1, good_day_2]) AS answer
    FROM survey_answers
), codes AS (
    SELECT dictionary, (row_number() OVER (PARTITION BY dictionary ORDER BY min((turn, row_id))) - 1)::INT AS code,
           answer
    FROM mentions GROUP BY dictionary, answer
), numbers AS (
    SELECT * REPLACE (
           CASE WHEN regexp_full_match(neighbours, number) AND isfinite(try_cast(neighbours AS DOUBLE))
                THEN try_cast(neighbours AS DOUBLE) END AS neighbours,
           CASE WHEN money = '-' THEN 0
                WHEN regexp_full_match(money, number) AND isfinite(try_cast(money AS DOUBLE))
                THEN try_cast(money AS DOUBLE) END AS money,
           CASE WHEN regexp_full_match(random_number, number) AND isfinite(try_cast(random_number AS DOUBLE))
                THEN try_cast(random_number AS DOUBLE) END AS random_number,
           CASE WHEN regexp_full_match(stress, number) AND try_cast(stress AS DOUBLE) BETWEEN 0 AND 100
                THEN try_cast(stress AS DOUBLE) END AS stress,
           CASE WHEN contains(bedtime, ':')
                 AND regexp_full_match(right(split_part(bedtime, ':', 1), 2), ' ?[+-]?[0-9]+ ?')
                THEN right(split_part(bedtime, ':', 1), 2)::INT ELSE 0 END AS bedtime)
    FROM forms
), tail AS (
    SELECT list(random_number ORDER BY random_number)[count(*) * 9 // 10 + 1] AS threshold
    FROM numbers WHERE random_number IS NOT NULL
)
SELECT row_id,
       (SELECT code FROM codes WHERE dictionary = 'programme' AND answer = numbers.programme) AS programme,
       CASE WHEN took_ml = 'yes' THEN 1 WHEN took_ml IN ('no', 'unknown') THEN 0 END AS took_ml,
       CASE WHEN took_ir = '1' THEN 1 WHEN took_ir IN ('0', 'unknown') THEN 0 END AS took_ir,
       CASE WHEN took_stats = 'mu' THEN 1 WHEN took_stats IN ('sigma', 'unknown') THEN 0 END AS took_stats,
       CASE WHEN took_db = 'ja' THEN 1 WHEN took_db IN ('nee', 'unknown') THEN 0 END AS took_db,
       CASE WHEN gender = 'female' THEN 1 WHEN gender IN ('male', 'unknown') THEN 0 END AS gender,
       (SELECT code FROM codes WHERE dictionary = 'chocolate' AND answer = numbers.chocolate) AS chocolate,
       coalesce(age, round_even(median(age) OVER (), 0))::INT AS age,
       neighbours,
       CASE WHEN stood_up = 'yes' THEN 1 WHEN stood_up IN ('no', 'unknown') THEN 0 END AS stood_up,
       coalesce(money, round_even(median(money) OVER (), 0)) AS money,
       CASE WHEN random_number > (FROM tail) THEN median(random_number) OVER () ELSE random_number END AS random_number,
       bedtime,
       (SELECT code FROM codes WHERE dictionary = 'good_day' AND answer = numbers.good_day_1) AS good_day_1,
       (SELECT code FROM codes WHERE dictionary = 'good_day' AND answer = numbers.good_day_2) AS good_day_2,
       coalesce(stress, median(stress) OVER ()) AS stress,
       (coalesce(stress, median(stress) OVER ()) > 25)::INT + (coalesce(stress, median(stress) OVER ()) > 50)::INT
           AS stress_class
FROM numbers
