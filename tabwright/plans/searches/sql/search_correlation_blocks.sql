WITH cells AS (
    SELECT * REPLACE (v - median(v) OVER (PARTITION BY name) AS v) -- centred, so large ids keep their precision
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, date_time))::DOUBLE FROM search_log)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (row_id))))
), families (block, pattern) AS (
    VALUES ('criteria', 'srch_(destination_id|length_of_stay|booking_window|.*_count|saturday_night_bool)'),
           ('hotel_static', 'prop_.*'),
           ('hotel_dynamic', 'position|price_usd|promotion_flag|.*affinity_score|(click|booking)_bool|gross_.*|.*_price'),
           ('visitor_location', 'visitor_location_country_id|orig_destination_distance'),
           ('visitor_history', 'visitor_hist_.*'),
           ('competitors', 'comp.*'),
           ('other', 'srch_id|site_id|random_bool')
), members AS (
    FROM cells JOIN (FROM (SELECT DISTINCT name FROM cells) JOIN families ON regexp_full_match(name, pattern)) USING (name)
)
SELECT block, a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n_pairs,
       CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v)
             AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
            THEN corr(a.v, b.v) END AS correlation
FROM members a JOIN members b USING (block, row_id)
GROUP BY ALL
