SELECT visitor_location_country_id, prop_country_id, count(*) AS n_rows, (row_number() OVER commonest)::INT AS rank
FROM search_log
WHERE visitor_location_country_id IS NOT NULL AND prop_country_id IS NOT NULL
GROUP BY visitor_location_country_id, prop_country_id
WINDOW commonest AS (PARTITION BY visitor_location_country_id ORDER BY count(*) DESC, prop_country_id)
