WITH scaled AS (
    SELECT booking_bool, position::DOUBLE AS position, prop_review_score, price_usd,
           (prop_location_score1 - min(prop_location_score1) OVER ())
               / coalesce(nullif(max(prop_location_score1) OVER () - min(prop_location_score1) OVER (), 0), 1)
               AS prop_location_score1
    FROM search_log WHERE price_usd < 1000
), cells AS (
    FROM (FROM scaled WHERE booking_bool = 1) UNPIVOT (v FOR column_name IN (COLUMNS(* EXCLUDE (booking_bool))))
), layout AS (
    SELECT column_name, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
           min(v) - 3 * bandwidth AS low, max(v) + 3 * bandwidth AS high
    FROM cells GROUP BY column_name HAVING max(v) > min(v)
), points AS (
    SELECT *, low + (high - low) * point / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM layout)
)
SELECT column_name, point, x, bandwidth,
       avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN cells USING (column_name)
GROUP BY ALL
