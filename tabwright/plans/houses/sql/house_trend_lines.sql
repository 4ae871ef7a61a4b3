WITH sales AS (
    SELECT unnest(['gr_liv_area', 'garage_area']) AS feature, unnest([gr_liv_area, garage_area])::DOUBLE AS v,
           ln(1 + sale_price) AS y
    FROM houses WHERE sale_price >= 0
), lines AS (
    SELECT feature, count(*) AS n, min(v) AS low, max(v) AS high, avg(v) AS centre, var_pop(v) * count(*) AS sxx,
           regr_slope(y, v) AS slope, regr_intercept(y, v) AS intercept
    FROM sales WHERE v IS NOT NULL GROUP BY feature HAVING n >= 3 AND high > low
), scatter AS (
    SELECT feature, sqrt(sum(pow(y - intercept - slope * v, 2)) / (min(n) - 2)) AS s
    FROM sales JOIN lines USING (feature) GROUP BY feature
), points AS (
    SELECT *, low + (high - low) * point / 99 AS x, 1.96 * s * sqrt(1 / n + pow(x - centre, 2) / sxx) AS margin
    FROM (SELECT *, unnest(range(100))::INT AS point FROM lines JOIN scatter USING (feature))
)
SELECT feature, point, x, slope, intercept, intercept + slope * x AS fitted,
       fitted - margin AS band_low, fitted + margin AS band_high
FROM points
