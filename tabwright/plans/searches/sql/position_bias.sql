SELECT position, count(*) FILTER (booking_bool = 1) AS n_booked, count(*) FILTER (booking_bool = 0) AS n_not_booked,
       count(*) AS n_rows, avg(booking_bool) AS booking_rate
FROM search_log
WHERE price_usd < 1000
GROUP BY position
