WITH cells AS (
    SELECT *, value - median(value) OVER (PARTITION BY column_name) AS shifted -- large ids keep their precision
    FROM (SELECT booking_bool AS class, COLUMNS(* EXCLUDE (row_id, date_time))::DOUBLE FROM search_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (class))))
)
SELECT class AS booking_bool, column_name, count(value) AS n_values, count(*) - count(value) AS n_nulls,
       avg(value) AS mean, stddev_samp(shifted) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM cells
GROUP BY class, column_name
