WITH ranked AS (
    SELECT *, row_number() OVER shown AS rank, sum(hit) OVER shown AS hits,
           row_number() OVER (PARTITION BY srch_id, label_column ORDER BY hit DESC) AS ideal_rank
    FROM (SELECT row_id, srch_id, position, click_bool, booking_bool FROM search_log)
    UNPIVOT (hit FOR label_column IN (click_bool, booking_bool))
    WINDOW shown AS (PARTITION BY srch_id, label_column ORDER BY position, row_id)
)
SELECT srch_id, label_column, count(*) AS n_rows, sum(hit)::BIGINT AS n_positives,
       CASE WHEN sum(hit) = 0 THEN 1 ELSE sum(hit / log2(rank + 1)) / sum(hit / log2(ideal_rank + 1)) END AS ndcg,
       coalesce(avg(hits / rank) FILTER (hit = 1), 1) AS average_precision
FROM ranked
GROUP BY srch_id, label_column
