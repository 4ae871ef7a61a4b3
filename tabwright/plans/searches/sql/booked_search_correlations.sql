WITH booked AS (
    SELECT *, sum(booking_bool) OVER hotel AS booking_count, count(*) OVER hotel AS impression_count,
           avg(booking_bool) OVER hotel AS booking_rate
    FROM search_log WHERE price_usd < 1000
    WINDOW hotel AS (PARTITION BY prop_id)
    QUALIFY max(booking_bool) OVER (PARTITION BY srch_id) = 1
), cells AS (
    SELECT * REPLACE (v - median(v) OVER (PARTITION BY column_name) AS v) -- centred, so large ids keep their precision
    FROM (SELECT prop_location_score2::DOUBLE AS target, COLUMNS(* EXCLUDE (row_id, date_time))::DOUBLE FROM booked)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (target))))
), found AS (
    SELECT column_name, count(v + target) AS n_pairs,
           CASE WHEN min(v + 0 * target) < max(v + 0 * target)
                 AND min(target + 0 * v) < max(target + 0 * v)
                THEN corr(v, target) END AS correlation
    FROM cells GROUP BY column_name
)
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, column_name))::INT AS rank FROM found
