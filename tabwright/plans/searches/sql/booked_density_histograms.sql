WITH scaled AS (
    SELECT booking_bool, position::DOUBLE AS position, prop_review_score, price_usd,
           (prop_location_score1 - min(prop_location_score1) OVER ())
               / coalesce(nullif(max(prop_location_score1) OVER () - min(prop_location_score1) OVER (), 0), 1)
               AS prop_location_score1
    FROM search_log WHERE price_usd < 1000
), cells AS (
    FROM (FROM scaled WHERE booking_bool = 1) UNPIVOT (v FOR column_name IN (COLUMNS(* EXCLUDE (booking_bool))))
), layout AS (
    SELECT column_name, count(*) AS n, min(v) AS low, max(v) AS high,
           2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / pow(n, 1 / 3) AS h,
           least(CASE WHEN h = 0 THEN floor(sqrt(n)) ELSE ceil((high - low) / h) END, 50)::INT AS k
    FROM cells GROUP BY column_name HAVING high > low
), counts AS (
    SELECT column_name, least(floor((v - low) * k / (high - low)), k - 1)::INT AS bin, count(*) AS filled
    FROM cells JOIN layout USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge,
       coalesce(filled, 0) AS n_values, n_values / (n * width) AS density
FROM (SELECT *, unnest(range(k))::INT AS bin, (high - low) / k AS width FROM layout)
LEFT JOIN counts USING (column_name, bin)
