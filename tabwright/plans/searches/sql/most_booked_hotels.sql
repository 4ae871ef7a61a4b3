SELECT prop_id, sum(booking_bool)::BIGINT AS booking_count,
       row_number() OVER (ORDER BY sum(booking_bool) DESC, prop_id) AS rank
FROM search_log
WHERE price_usd < 1000
GROUP BY prop_id
