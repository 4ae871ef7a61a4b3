WITH used AS (
    SELECT row_id, booking_bool AS booked, sum(booking_bool) OVER (PARTITION BY prop_id) AS hotel_bookings,
           COLUMNS(['booking_bool', 'click_bool', 'position', 'price_usd', 'prop_location_score1',
                    'prop_location_score2', 'prop_review_score', 'prop_starrating'])::DOUBLE
    FROM search_log WHERE price_usd < 1000
), binned AS (
    SELECT *,
           CASE WHEN max(v) OVER whole = min(v) OVER whole THEN 0
                ELSE least(floor((v - min(v) OVER whole) * 10 / (max(v) OVER whole - min(v) OVER whole)), 9)
           END::INT AS bin
    FROM used UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (row_id, booked, hotel_bookings))))
    WINDOW whole AS (PARTITION BY name)
)
SELECT a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows,
       sum(a.booked)::BIGINT AS n_bookings, avg(a.hotel_bookings) AS mean_hotel_bookings
FROM binned a JOIN binned b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY ALL
