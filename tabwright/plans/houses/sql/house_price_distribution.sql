WITH measured AS (
    SELECT unnest(['raw', 'log']) AS scale, unnest([sale_price, ln(1 + sale_price)]) AS value
    FROM houses WHERE sale_price >= 0
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured WHERE value IS NOT NULL
    WINDOW box AS (PARTITION BY scale)
)
SELECT scale, count(*) AS n_values, avg(value) AS mean, stddev_pop(value) AS std,
       min(q1) AS q1, quantile_cont(value, 0.5) AS median, min(q3) AS q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY scale
