SELECT count(*) AS n_rows,
       count(*) FILTER ((score IS NULL) != (mean IS NULL) OR abs(score - mean) > 1e-9) AS n_different,
       n_different = 0 AS equal
FROM (
    SELECT prop_review_score AS score, avg(prop_review_score) OVER (PARTITION BY prop_id) AS mean
    FROM search_log WHERE price_usd < 1000
)
