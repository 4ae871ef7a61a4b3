SELECT CASE WHEN strftime(try_strptime(date_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_time
            THEN left(date_time, 7) ELSE 'unknown' END AS month,
       count(*) AS n_rows, sum(booking_bool)::BIGINT AS n_bookings
FROM search_log
GROUP BY ALL
