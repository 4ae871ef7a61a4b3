WITH priced AS (
    FROM search_log WHERE price_usd < 1000
), staged AS (
    SELECT 'all' AS stage, * FROM search_log
    UNION ALL SELECT 'priced', * FROM priced
    UNION ALL SELECT 'booked_searches', * FROM priced QUALIFY max(booking_bool) OVER (PARTITION BY srch_id) = 1
)
SELECT stage, count(row_id) AS n_rows, count(DISTINCT srch_id) AS n_searches, count(DISTINCT prop_id) AS n_hotels,
       count(*) FILTER (click_bool = 1) AS n_clicks, count(*) FILTER (booking_bool = 1) AS n_bookings,
       avg(booking_bool) AS booking_rate, max(in_search)::BIGINT AS max_bookings_per_search
FROM (SELECT unnest(['all', 'priced', 'booked_searches']) AS stage)
LEFT JOIN (SELECT *, sum(booking_bool) OVER (PARTITION BY stage, srch_id) AS in_search FROM staged) USING (stage)
GROUP BY stage
