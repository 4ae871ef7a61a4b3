WITH hotels AS (
    SELECT column_name, prop_id, count(*) AS shown, count(v) AS filled, count(DISTINCT v) AS different
    FROM (SELECT prop_id, prop_review_score, prop_location_score2 FROM search_log WHERE price_usd < 1000)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (prop_review_score, prop_location_score2))
    GROUP BY ALL
)
SELECT column_name, count(prop_id) AS n_hotels, count(*) FILTER (filled = 0) AS n_without_value,
       count(*) FILTER (filled BETWEEN 1 AND shown - 1) AS n_fillable, count(*) FILTER (different > 1) AS n_varying,
       n_fillable + n_varying = 0 AS equals_hotel_mean
FROM (SELECT unnest(['prop_review_score', 'prop_location_score2']) AS column_name) LEFT JOIN hotels USING (column_name)
GROUP BY column_name
