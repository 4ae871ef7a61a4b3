SELECT feature, value, count(*) FILTER (survived = 1) AS n_survived, count(*) FILTER (survived = 0) AS n_died,
       n_survived / count(*) AS survival_rate,
       (row_number() OVER (PARTITION BY feature ORDER BY survival_rate DESC, value))::INT AS rank
FROM (SELECT survived, COLUMNS(['sex', 'pclass', 'embarked', 'parch', 'sibsp'])::VARCHAR FROM passengers)
UNPIVOT (value FOR feature IN (sex, pclass, embarked, parch, sibsp))
GROUP BY feature, value
