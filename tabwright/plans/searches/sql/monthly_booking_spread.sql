WITH months AS (
    SELECT sum(booking_bool)::DOUBLE AS booked
    FROM search_log
    WHERE strftime(try_strptime(date_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_time
    GROUP BY left(date_time, 7)
)
SELECT count(*) AS n_months, quantile_cont(booked, 0.25) AS q1, quantile_cont(booked, 0.5) AS median,
       quantile_cont(booked, 0.75) AS q3, min(booked) AS whisker_low, max(booked) AS whisker_high
FROM months
HAVING count(*) > 0
