SELECT srch_id, count(*) AS n_rows, min(row_no) AS first_row, max(row_no) AS last_row
FROM (SELECT srch_id, row_number() OVER (ORDER BY srch_id) - 1 AS row_no FROM search_test)
GROUP BY srch_id
