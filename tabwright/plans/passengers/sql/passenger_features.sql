WITH listed AS (
    SELECT 'passengers' AS source_table, * FROM passengers
    UNION ALL BY NAME
    SELECT 'passengers_test' AS source_table, * FROM passengers_test
), coded AS (
    SELECT * REPLACE (CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex) FROM listed
), ports AS (
    SELECT source_table, first(embarked ORDER BY n DESC, embarked) AS commonest
    FROM (SELECT source_table, embarked, count(*) AS n FROM listed WHERE embarked IS NOT NULL GROUP BY ALL)
    GROUP BY source_table
), ages AS (
    SELECT source_table, sex, pclass, floor(2 * quantile_cont(age, 0.5) + 0.5) / 2 AS typical FROM coded GROUP BY ALL
), filled AS (
    SELECT *, trunc(coalesce(age, typical)) AS whole_age,
           last_value(fare IGNORE NULLS) OVER (PARTITION BY source_table ORDER BY passenger_id) AS paid
    FROM coded LEFT JOIN ports USING (source_table) LEFT JOIN ages USING (source_table, sex, pclass)
)
SELECT source_table, passenger_id, survived, pclass, sex,
       (whole_age > 16)::INT + (whole_age > 32)::INT + (whole_age > 48)::INT + (whole_age > 64)::INT AS age_band,
       CASE coalesce(embarked, commonest) WHEN 'S' THEN 1 WHEN 'C' THEN 2 WHEN 'Q' THEN 3 END AS embarked,
       (paid > 7.91)::INT + (paid > 14.454)::INT + (paid > 31)::INT + (paid > 99)::INT + (paid > 250)::INT AS fare_band
FROM filled
