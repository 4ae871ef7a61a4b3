SELECT direction, country_id, count(*) AS n_bookings,
       (row_number() OVER (PARTITION BY direction ORDER BY count(*) DESC, country_id))::INT AS rank
FROM (
    SELECT unnest(['from', 'to']) AS direction, unnest([visitor_location_country_id, prop_country_id]) AS country_id
    FROM search_log WHERE booking_bool = 1
)
WHERE country_id IS NOT NULL
GROUP BY direction, country_id
