WITH shown AS (
    SELECT 'search_log' AS source_table, row_id, prop_id, date_time, booking_bool FROM search_log
    UNION ALL SELECT 'search_test', row_id, prop_id, date_time, NULL FROM search_test
), dated AS (
    SELECT *, CASE WHEN strftime(try_strptime(date_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date_time
                   THEN try_cast(date_time AS TIMESTAMP) END AS shown_at
    FROM shown
)
SELECT source_table, row_id, prop_id, year(shown_at)::INT AS year, month(shown_at)::INT AS month,
       CASE WHEN shown_at IS NOT NULL THEN count(*) OVER season END AS monthly_count,
       CASE WHEN shown_at IS NOT NULL THEN sum(booking_bool) OVER season END::BIGINT AS monthly_bookings
FROM dated
WINDOW season AS (PARTITION BY source_table, prop_id, month(shown_at))
