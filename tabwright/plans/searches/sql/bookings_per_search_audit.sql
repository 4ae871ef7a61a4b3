SELECT n_bookings, count(*) AS n_searches, n_bookings > 1 AS is_violation
FROM (SELECT sum(booking_bool)::BIGINT AS n_bookings FROM search_log WHERE price_usd < 1000 GROUP BY srch_id)
GROUP BY n_bookings
