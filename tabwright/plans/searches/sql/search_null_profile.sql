WITH counts AS (
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id))) FROM search_log)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT column_name, n_rows - filled AS n_nulls, 100 * filled / nullif(n_rows, 0) AS percent_present,
       10 * n_nulls > n_rows AS is_sparse, (row_number() OVER (ORDER BY filled, ordinal_position))::INT AS rank
FROM counts JOIN information_schema.columns USING (column_name)
WHERE table_name = 'search_log'
