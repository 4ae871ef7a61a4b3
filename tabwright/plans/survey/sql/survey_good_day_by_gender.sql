SELECT answer, count(*) FILTER (gender = 'male') AS n_male, count(*) FILTER (gender = 'female') AS n_female,
       count(*) FILTER (gender = 'unknown') AS n_unknown, count(*) AS n_total
FROM (SELECT gender, unnest([good_day_1, good_day_2]) AS answer FROM survey_answers)
WHERE answer IS NOT NULL
GROUP BY answer
