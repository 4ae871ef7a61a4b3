SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS row_no, *
FROM search_log
QUALIFY row_no < 100000
