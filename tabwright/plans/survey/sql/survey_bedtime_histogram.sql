WITH bedtimes AS (
    SELECT row_id,
           CASE WHEN contains(bedtime, ':')
                 AND regexp_full_match(right(split_part(bedtime, ':', 1), 2), ' ?[+-]?[0-9]+ ?')
                THEN right(split_part(bedtime, ':', 1), 2)::INT ELSE 0 END AS hour
    FROM survey_answers
)
SELECT hour, count(row_id) AS n_forms, count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS share
FROM (SELECT unnest(range(24))::INT AS hour) LEFT JOIN bedtimes USING (hour)
GROUP BY hour
