SELECT prop_id, count(*) AS impression_count, sum(booking_bool)::BIGINT AS booking_count,
       avg(booking_bool) AS booking_rate
FROM search_log
WHERE price_usd < 1000
GROUP BY prop_id
