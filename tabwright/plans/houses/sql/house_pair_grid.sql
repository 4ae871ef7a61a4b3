WITH cells AS (
    SELECT house_id, unnest(range(7)) AS place,
           unnest(['sale_price', 'overall_qual', 'gr_liv_area', 'garage_cars', 'garage_area', 'total_bsmt_sf',
                   'first_flr_sf']) AS name,
           unnest([sale_price, overall_qual, gr_liv_area, garage_cars, garage_area, total_bsmt_sf, first_flr_sf]) AS v
    FROM houses
), binned AS (
    SELECT *,
           CASE WHEN max(v) OVER whole = min(v) OVER whole THEN 0
                ELSE least(floor((v - min(v) OVER whole) * 10 / (max(v) OVER whole - min(v) OVER whole)), 9)
           END::INT AS bin
    FROM cells WHERE v IS NOT NULL
    WINDOW whole AS (PARTITION BY name)
)
SELECT a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n_rows
FROM binned a JOIN binned b ON a.house_id = b.house_id AND a.place < b.place
GROUP BY ALL
