SELECT row_id, srch_id, prop_id, price_usd, row_number() OVER (ORDER BY price_usd, row_id) AS rank
FROM search_log
WHERE booking_bool = 1 AND price_usd > 1000
