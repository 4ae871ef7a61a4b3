SELECT row_id, srch_id, prop_id, (sum(booking_bool) OVER hotel)::BIGINT AS booking_count,
       count(*) OVER hotel AS impression_count, avg(booking_bool) OVER hotel AS booking_rate
FROM search_log
WHERE price_usd < 1000
WINDOW hotel AS (PARTITION BY prop_id)
