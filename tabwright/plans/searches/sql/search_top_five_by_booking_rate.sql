WITH rates AS (
    SELECT prop_id, sum(booking_bool) / count(*) AS booking_rate FROM search_log WHERE price_usd < 1000 GROUP BY prop_id
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY srch_id ORDER BY booking_rate DESC NULLS LAST, prop_id))::INT AS rank
    FROM (SELECT DISTINCT srch_id, prop_id FROM search_test) LEFT JOIN rates USING (prop_id)
)
SELECT srch_id, rank, prop_id, booking_rate FROM ranked WHERE rank <= 5
