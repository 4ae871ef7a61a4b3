SELECT booking_bool, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, booking_bool) AS rank
FROM search_log
GROUP BY booking_bool
