SELECT row_id, srch_id, date_time, site_id, visitor_location_country_id, prop_country_id, prop_id, prop_starrating,
       coalesce(prop_review_score, avg(prop_review_score) OVER ()) AS prop_review_score,
       prop_brand_bool, prop_location_score1, prop_log_historical_price, position, price_usd, promotion_flag,
       srch_destination_id, srch_length_of_stay, srch_booking_window, srch_adults_count, srch_children_count,
       srch_room_count, srch_saturday_night_bool, random_bool, click_bool, booking_bool,
       CASE click_bool + booking_bool WHEN 2 THEN 1 WHEN 1 THEN -1 ELSE 0 END AS outcome
FROM search_log
