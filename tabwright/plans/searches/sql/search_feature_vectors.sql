WITH fitted AS (
    FROM search_log WHERE price_usd < 1000
), learned AS (
    SELECT *, (SELECT list(DISTINCT prop_starrating ORDER BY prop_starrating)[2:] FROM fitted
               WHERE prop_starrating IS NOT NULL) AS stars,
              (SELECT list(DISTINCT prop_review_score ORDER BY prop_review_score)[2:] FROM fitted
               WHERE prop_review_score IS NOT NULL) AS reviews
    FROM (SELECT true AS is_fitted, * FROM fitted UNION ALL BY NAME SELECT false AS is_fitted, * FROM search_test)
), encoded AS (
    SELECT is_fitted, row_id, srch_id, prop_id, list_concat(
               [coalesce(price_usd, (SELECT avg(price_usd) FROM fitted)),
                coalesce(prop_location_score1, (SELECT avg(prop_location_score1) FROM fitted)),
                coalesce(prop_location_score2, (SELECT avg(prop_location_score2) FROM fitted))],
               list_transform(stars, lambda level: (prop_starrating IS NOT DISTINCT FROM level)::DOUBLE),
               list_transform(reviews, lambda level: (prop_review_score IS NOT DISTINCT FROM level)::DOUBLE)
           ) AS vector
    FROM learned
), entries AS (
    SELECT * EXCLUDE (vector), generate_subscripts(vector, 1) AS place, unnest(vector) AS v FROM encoded
), scales AS (
    SELECT place, avg(v) AS mean, stddev_pop(v) AS std FROM entries WHERE is_fitted GROUP BY place HAVING min(v) < max(v)
)
SELECT row_id, srch_id, prop_id, list(coalesce((v - mean) / std, 0) ORDER BY place) AS features
FROM entries LEFT JOIN scales USING (place)
WHERE NOT is_fitted
GROUP BY ALL
