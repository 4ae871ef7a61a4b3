WITH cells AS (
    SELECT * REPLACE (v - median(v) OVER (PARTITION BY name) AS v) -- centred, so large ids keep their precision
    FROM (SELECT house_id, COLUMNS(* EXCLUDE (house_id))::DOUBLE FROM houses)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (house_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n_pairs,
       CASE WHEN min(a.v + 0 * b.v) < max(a.v + 0 * b.v)
             AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v)
            THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (house_id)
GROUP BY ALL
