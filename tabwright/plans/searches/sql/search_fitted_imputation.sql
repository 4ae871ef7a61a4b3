WITH filled AS (
    SELECT row_id,
           coalesce(prop_location_score2, (SELECT avg(prop_location_score2) FROM search_log)) AS prop_location_score2,
           coalesce(srch_query_affinity_score, (SELECT min(srch_query_affinity_score) FROM search_log))
               AS srch_query_affinity_score,
           coalesce(orig_destination_distance, (SELECT median(orig_destination_distance) FROM search_log))
               AS orig_destination_distance,
           (SELECT min(orig_destination_distance) FROM search_log) AS low,
           (SELECT max(orig_destination_distance) FROM search_log) AS high
    FROM search_test
)
SELECT * EXCLUDE (low, high),
       CASE WHEN low = high THEN 0 ELSE (orig_destination_distance - low) / (high - low) END AS distance_scaled
FROM filled
